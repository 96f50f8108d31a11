SELECT speaker, count(*) AS talk_count, sum(site_views)::BIGINT AS site_views,
    sum(platform_views)::BIGINT AS platform_views, sum(likes)::BIGINT AS likes,
    sum(comments)::BIGINT AS comments, first(slug ORDER BY all_views DESC, slug) AS best_slug
FROM credited JOIN audience USING (slug)
GROUP BY speaker
