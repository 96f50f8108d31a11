SELECT DISTINCT ON (video_id) video_id, fetched_at AS first_seen_at, playlistId, title
FROM sightings ANTI JOIN video_stats ON id = video_id
ORDER BY fetched_at, page_id, position
