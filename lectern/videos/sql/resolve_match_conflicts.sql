SELECT *,
    count(*) OVER (PARTITION BY slug) AS videos_for_slug,
    count(*) OVER (PARTITION BY yt_id) AS slugs_for_video,
    row_number() OVER (PARTITION BY slug ORDER BY score DESC NULLS LAST, yt_id) = 1
        AND row_number() OVER (PARTITION BY yt_id ORDER BY score DESC NULLS LAST, slug) = 1 AS kept
FROM (
    SELECT slug, yt_id, max(score) FILTER (NOT isnan(score)) AS score FROM video_matches
    WHERE slug IS NOT NULL AND yt_id IS NOT NULL
    GROUP BY slug, yt_id
)
