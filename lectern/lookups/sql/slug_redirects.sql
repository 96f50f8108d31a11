WITH uses AS (
    SELECT slug, true AS is_match FROM video_matches
    UNION ALL
    SELECT argument, false FROM calls WHERE tool = 'get_talk'
),
sought AS (
    SELECT slug AS unknown_slug, count(*) FILTER (is_match) AS match_rows,
        count(*) FILTER (NOT is_match) AS requests,
        regexp_extract_all(lower(slug), '[\p{L}\p{Nd}]+') AS asked
    FROM uses ANTI JOIN talks USING (slug)
    WHERE slug IS NOT NULL
    GROUP BY slug
),
known AS (SELECT slug, regexp_extract_all(lower(slug), '[\p{L}\p{Nd}]+') AS held FROM talks),
shorter_sought AS (
    SELECT unknown_slug, asked[:place] || asked[place + 2:] AS held
    FROM (SELECT *, unnest(range(len(asked))) AS place FROM sought WHERE len(asked) > 1)
),
shorter_known AS (
    SELECT slug, held[:place] || held[place + 2:] AS asked
    FROM (SELECT *, unnest(range(len(held))) AS place FROM known WHERE len(held) > 1)
),
near AS (
    SELECT unknown_slug, slug, 0 AS distance FROM sought JOIN known ON asked = held
    WHERE len(asked) > 0
    UNION SELECT unknown_slug, slug, 1 FROM shorter_sought JOIN known USING (held)
    UNION SELECT unknown_slug, slug, 1 FROM shorter_known JOIN sought USING (asked)
),
best AS (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY unknown_slug))
SELECT unknown_slug, match_rows, requests, count(slug) AS candidates,
    CASE WHEN count(slug) = 1 THEN min(slug) END AS target_slug
FROM sought LEFT JOIN best USING (unknown_slug)
GROUP BY unknown_slug, match_rows, requests
