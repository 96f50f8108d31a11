SELECT slug, year, site_views, platform_views,
    likes / nullif(platform_views, 0) AS like_rate,
    comments / nullif(platform_views, 0) AS comment_rate,
    if(year IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY all_views DESC)) AS year_rank
FROM audience
