WITH updates AS (
    SELECT DISTINCT ON (id) id, statistics, fetched_at FROM fetched_records
    WHERE id IS NOT NULL AND statistics IS NOT NULL
    ORDER BY fetched_at DESC, response_id DESC, position DESC
),
merged AS (
    SELECT * FROM updates
    UNION ALL
    SELECT id, statistics, NULL FROM video_stats ANTI JOIN updates USING (id)
),
published AS (
    SELECT c._id, c.slug, m.yt_id, fetched_at, list_transform(
        [v.statistics.viewCount, v.statistics.commentCount,
            v.statistics.likeCount, v.statistics.favoriteCount],
        lambda raw: try_cast(regexp_extract(raw, '^[0-9]{1,15}$') AS BIGINT)
    ) AS counts
    FROM catalogue c
    LEFT JOIN video_matches m ON m.slug = c.slug
    LEFT JOIN merged v ON v.id = m.yt_id
),
-- Every speaker of a talk must show each of the talk's rows.
listings AS (SELECT slug, count(*) AS speakers FROM credited GROUP BY slug)
SELECT _id, slug, yt_id, watch_next,
    {
        'viewCount_yt': counts[1], 'commentCount_yt': counts[2], 'likeCount_yt': counts[3],
        'favoriteCount_yt': counts[4], 'viewCount_site': site_views
    } AS statistics,
    fetched_at, coalesce(speakers, 0) AS speaker_documents
FROM published
LEFT JOIN choices USING (slug)
LEFT JOIN site USING (slug)
LEFT JOIN listings USING (slug)
