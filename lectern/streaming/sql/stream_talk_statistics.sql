SELECT DISTINCT ON (slug, yt_id) slug, yt_id, fetched_at,
    try_cast(regexp_extract(statistics.viewCount, '^[0-9]{1,15}$') AS BIGINT) AS views,
    try_cast(regexp_extract(statistics.likeCount, '^[0-9]{1,15}$') AS BIGINT) AS likes,
    try_cast(regexp_extract(statistics.commentCount, '^[0-9]{1,15}$') AS BIGINT) AS comments
FROM video_matches JOIN fetched_records ON id = yt_id
WHERE slug IS NOT NULL AND statistics IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, position DESC
