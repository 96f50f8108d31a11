SELECT 'talk_list' AS source, count(*) AS total_rows, count(id) AS rows_with_id,
    count(DISTINCT id) AS distinct_ids
FROM talk_list
UNION ALL SELECT 'talk_details', count(*), count(id), count(DISTINCT id) FROM talk_details
UNION ALL SELECT 'talk_tags', count(*), count(id), count(DISTINCT id) FROM talk_tags
UNION ALL SELECT 'related_videos', count(*), count(id), count(DISTINCT id) FROM related_videos
