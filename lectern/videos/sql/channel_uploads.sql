WITH playlists AS (
    SELECT DISTINCT ON (channel_id)
        channel_id, items[1].contentDetails.relatedPlaylists.uploads AS playlistId
    FROM channel_responses
    ORDER BY fetched_at DESC, response_id DESC
)
SELECT DISTINCT ON (channel_id, video_id) channel_id, video_id, title, fetched_at AS last_seen_at,
    (SELECT count(DISTINCT slug) FROM video_matches WHERE yt_id = video_id) AS matched_talks
FROM playlists JOIN sightings USING (playlistId)
ORDER BY fetched_at DESC, page_id DESC, position DESC
