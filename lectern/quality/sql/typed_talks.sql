SELECT _id, slug, speakers, title, duration_seconds, published_date, year AS published_year,
    coalesce(cleaned, []) AS tags
FROM dated_talks
LEFT JOIN (SELECT slug, list(tag ORDER BY tag) AS cleaned FROM clean_tags GROUP BY slug)
    USING (slug)
