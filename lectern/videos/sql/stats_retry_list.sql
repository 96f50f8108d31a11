WITH asked AS (
    SELECT *, unnest(list_distinct(string_split(requested_ids, ','))) AS yt_id FROM responses
),
latest AS (
    SELECT DISTINCT ON (yt_id) yt_id,
        CASE
            WHEN response_id IS NULL THEN 'never_asked'
            WHEN error IS NOT NULL THEN 'failed'
            WHEN list_contains([item.id FOR item IN items], yt_id) IS NOT TRUE THEN 'not_returned'
        END AS reason,
        count(response_id) OVER (PARTITION BY yt_id) AS attempts,
        fetched_at AS last_asked_at
    FROM (SELECT DISTINCT yt_id FROM video_matches WHERE yt_id IS NOT NULL)
    LEFT JOIN asked USING (yt_id)
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT * FROM latest WHERE reason IS NOT NULL
