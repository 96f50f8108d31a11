SELECT channel_id, count(*) AS videos, count(*) FILTER (is_matched) AS matched_videos,
    sum(views)::BIGINT AS total_views, sum(if(is_matched, views, 0))::BIGINT AS matched_views
FROM (
    SELECT channel_id, coalesce(max(views), 0) AS views,
        yt_id IN (SELECT yt_id FROM video_matches) AS is_matched
    FROM video_counts
    WHERE channel_id IS NOT NULL
    GROUP BY channel_id, yt_id
)
GROUP BY channel_id
