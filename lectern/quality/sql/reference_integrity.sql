WITH checked (source_column, value, found) AS (
    SELECT 'talk_details.id', id, id IN (SELECT id FROM talk_list) FROM talk_details
    UNION ALL SELECT 'talk_tags.id', id, id IN (SELECT id FROM talk_list) FROM talk_tags
    UNION ALL SELECT 'related_videos.id', id, id IN (SELECT id FROM talk_list) FROM related_videos
    UNION ALL SELECT 'related_videos.related_id', related_id,
        related_id IN (SELECT id FROM talk_list) FROM related_videos
    UNION ALL SELECT 'video_matches.slug', slug, slug IN (SELECT slug FROM talk_list)
        FROM video_matches
    UNION ALL SELECT 'video_matches.yt_id', yt_id, yt_id IN (SELECT id FROM video_stats)
        FROM video_matches
    UNION ALL SELECT 'video_stats.id', id, id IN (SELECT yt_id FROM video_matches) FROM video_stats
),
expected AS (
    SELECT unnest([
        'talk_details.id', 'talk_tags.id', 'related_videos.id', 'related_videos.related_id',
        'video_matches.slug', 'video_matches.yt_id', 'video_stats.id'
    ]) AS source_column
)
SELECT source_column, count(checked.source_column) AS total_rows,
    total_rows - count(value) AS null_rows,
    count(value) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (found IS NOT TRUE) AS orphan_values
FROM expected LEFT JOIN checked USING (source_column)
GROUP BY source_column
