WITH RECURSIVE chain AS (
    SELECT crawl_id, playlistId, 0 AS page_no, nextPageToken, items, [page_id] AS visited
    FROM latest_pages WHERE pageToken IS NULL
    UNION ALL
    SELECT crawl_id, playlistId, page_no + 1, p.nextPageToken, p.items, visited || [page_id]
    FROM chain c JOIN latest_pages p USING (crawl_id, playlistId)
    WHERE p.pageToken = nullif(c.nextPageToken, '') AND NOT list_contains(visited, page_id)
)
SELECT crawl_id, playlistId,
    row_number() OVER (PARTITION BY crawl_id, playlistId ORDER BY page_no, place) - 1 AS position,
    page_no, item.snippet.resourceId.videoId AS video_id, item.snippet.title,
    item.snippet.publishedAt
FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS place FROM chain)
