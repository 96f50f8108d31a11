SELECT c.slug, watch_next, c.score, count(target) AS related_count,
    count(*) FILTER (target = watch_next) > 0 AS agrees,
    max(coalesce(s.score, 0)) FILTER (target IS NOT NULL) AS best_related_score
FROM choices c
LEFT JOIN links ON source = c.slug
LEFT JOIN tag_scores s ON s.slug = source AND s.other = target
GROUP BY c.slug, watch_next, c.score
