WITH worded AS (
    SELECT DISTINCT slug, yt_id, title, yt_title,
        regexp_extract_all(lower(concat_ws(' ', title, speakers)), '[\p{L}\p{Nd}]+') AS own,
        regexp_extract_all(lower(yt_title), '[\p{L}\p{Nd}]+') AS theirs
    FROM video_matches JOIN talks USING (slug)
    WHERE yt_id IS NOT NULL AND yt_title IS NOT NULL
)
SELECT slug, yt_id, title, yt_title,
    len(list_intersect(own, theirs)) / nullif(len(list_distinct(own || theirs)), 0) AS similarity
FROM worded
WHERE similarity < 0.3
