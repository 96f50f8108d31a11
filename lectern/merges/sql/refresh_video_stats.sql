WITH updates AS (
    SELECT DISTINCT ON (id) id, snippet, statistics, fetched_at FROM fetched_records
    WHERE id IS NOT NULL AND statistics IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC, position DESC
)
SELECT *, if(id IN (SELECT id FROM video_stats), 'updated', 'inserted') AS action FROM updates
UNION ALL
SELECT *, NULL, 'kept' FROM video_stats ANTI JOIN updates USING (id)
