SELECT DISTINCT ON (_id) _id, yt_id, response_id, items, error
FROM video_matches LEFT JOIN responses ON requested_ids = yt_id
WHERE yt_id IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC
