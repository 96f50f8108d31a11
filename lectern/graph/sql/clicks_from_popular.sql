WITH RECURSIVE reached (slug, hops, from_slug) USING KEY (slug) AS (
    SELECT slug, 0, slug FROM talks JOIN site USING (slug) WHERE site_views >= 1000000
    UNION ALL
    SELECT target, min(hops) + 1, min(from_slug)
    FROM reached JOIN links ON source = slug
    WHERE target NOT IN (SELECT slug FROM recurring.reached)
    GROUP BY target
)
SELECT slug, hops, from_slug FROM talks LEFT JOIN reached USING (slug)
