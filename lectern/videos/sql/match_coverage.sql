SELECT count(*) AS total, count(*) - count(yt_id) AS unmatched,
    unmatched / nullif(total, 0) AS unmatched_share
FROM video_matches
