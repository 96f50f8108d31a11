WITH unmatched AS (
    SELECT slug, list_distinct(
        regexp_extract_all(lower(concat_ws(' ', title, speakers)), '[\p{L}\p{Nd}]+')
    ) AS words
    FROM talks ANTI JOIN (SELECT slug FROM video_matches WHERE yt_id IS NOT NULL) USING (slug)
),
unclaimed AS (
    SELECT video_id, title,
        list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT DISTINCT video_id, title FROM sightings)
    ANTI JOIN video_matches ON yt_id = video_id
),
compared AS (
    SELECT slug, video_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM (SELECT slug, len(words) AS size, unnest(words) AS word FROM unmatched) a
    JOIN (SELECT video_id, title, len(words) AS size, unnest(words) AS word FROM unclaimed) b
        USING (word)
    GROUP BY slug, video_id, title, a.size, b.size
)
SELECT DISTINCT ON (slug) * FROM compared
WHERE similarity >= 0.6
ORDER BY similarity DESC, video_id
