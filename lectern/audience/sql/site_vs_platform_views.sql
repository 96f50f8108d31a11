SELECT year, count(*) AS talk_count, sum(a.site_views)::BIGINT AS site_views,
    sum(a.platform_views)::BIGINT AS platform_views,
    count(*) FILTER (a.platform_views > a.site_views) AS platform_ahead,
    CASE WHEN count(DISTINCT a.site_views) > 1 AND count(DISTINCT a.platform_views) > 1
        THEN corr(ln(1 + a.site_views), ln(1 + a.platform_views))
    END AS correlation
FROM audience a
WHERE year IS NOT NULL AND a.site_views IS NOT NULL AND a.platform_views IS NOT NULL
GROUP BY year
