SELECT batch_no, count(*) AS id_count, string_agg(yt_id, ',' ORDER BY _id) AS ids
FROM (
    SELECT *, (row_number() OVER (ORDER BY _id) - 1) // 50 AS batch_no
    FROM video_matches WHERE yt_id IS NOT NULL
)
GROUP BY batch_no
