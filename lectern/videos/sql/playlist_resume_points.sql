WITH RECURSIVE walk AS (
    SELECT DISTINCT crawl_id, playlistId, NULL::VARCHAR AS status, []::BIGINT[] AS visited,
        0::BIGINT AS items_read, NULL::VARCHAR AS token
    FROM playlist_pages
    UNION ALL
    SELECT w.crawl_id, w.playlistId,
        CASE
            WHEN page_id IS NULL THEN 'missing'
            WHEN list_contains(visited, page_id) THEN 'loop'
            WHEN items IS NULL THEN 'failed'
            WHEN coalesce(nextPageToken, '') = '' THEN 'complete'
        END AS outcome,
        if(outcome <> 'complete', visited, visited || [page_id]),
        if(outcome <> 'complete', items_read, items_read + len(items)),
        if(outcome <> 'complete', token, nullif(nextPageToken, ''))
    FROM walk w LEFT JOIN latest_pages p
        ON p.crawl_id = w.crawl_id AND p.playlistId = w.playlistId
        AND p.pageToken IS NOT DISTINCT FROM w.token
    WHERE status IS NULL
)
SELECT crawl_id, playlistId, status, len(visited) AS pages_read, items_read, token AS resume_token
FROM walk
WHERE status IS NOT NULL
