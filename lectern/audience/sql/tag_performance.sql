SELECT tag, count(*) AS talk_count, sum(views)::BIGINT AS total_views,
    median(views) AS median_views,
    first(slug ORDER BY views DESC, slug) FILTER (views IS NOT NULL) AS best_slug
FROM clean_tags JOIN (
    SELECT slug, coalesce(site_views + platform_views, site_views, platform_views) AS views
    FROM audience
) USING (slug)
GROUP BY tag
