SELECT DISTINCT ON (channel_id)
    channel_id, fetched_at, items[1].contentDetails.relatedPlaylists.uploads AS uploads
FROM channel_responses
ORDER BY fetched_at DESC, response_id DESC
