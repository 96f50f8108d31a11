SELECT slug, max(views) AS site_views, min(views) AS lowest_views, count(*) AS link_rows,
    count(viewedCount) FILTER (views IS NULL) AS unreadable_rows
FROM link_counts
WHERE slug IS NOT NULL
GROUP BY slug
