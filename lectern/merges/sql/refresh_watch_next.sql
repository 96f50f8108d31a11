WITH new_talks AS (
    SELECT slug, min(id) AS id FROM talk_list ANTI JOIN talks USING (slug)
    WHERE slug IS NOT NULL
    GROUP BY slug
),
all_tags AS (FROM tag_rows UNION ALL SELECT slug, tag FROM new_talks JOIN talk_tags USING (id)),
rebuilt AS (
    SELECT DISTINCT ON (a.slug) a.slug, b.slug AS watch_next, count(*) AS score
    FROM all_tags a JOIN all_tags b ON a.tag = b.tag AND a.slug <> b.slug
    GROUP BY a.slug, b.slug
    ORDER BY score DESC, b.slug
)
SELECT slug, is_new, choices.watch_next AS previous_next, rebuilt.watch_next, rebuilt.score
FROM (SELECT slug, true AS is_new FROM new_talks UNION ALL SELECT slug, false FROM talks)
LEFT JOIN choices USING (slug)
LEFT JOIN rebuilt USING (slug)
WHERE is_new OR choices.watch_next IS DISTINCT FROM rebuilt.watch_next
