SELECT speaker, count(*) AS videos, sum(views)::BIGINT AS views, max(fetched_at) AS as_of
FROM (
    SELECT DISTINCT ON (speaker, yt_id) speaker, views, fetched_at
    FROM credited JOIN video_matches USING (slug) JOIN readings USING (yt_id)
    ORDER BY fetched_at DESC, response_id DESC, position DESC
)
GROUP BY speaker
