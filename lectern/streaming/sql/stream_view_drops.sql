SELECT yt_id, response_id, fetched_at,
    lag(views) OVER (PARTITION BY yt_id ORDER BY fetched_at, response_id) AS previous_views, views
FROM (SELECT DISTINCT ON (yt_id, response_id) * FROM readings ORDER BY position DESC)
QUALIFY views < previous_views
