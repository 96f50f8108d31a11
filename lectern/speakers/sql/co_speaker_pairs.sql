SELECT a.name AS name_a, b.name AS name_b, count(*) AS joint_talks,
    sum(coalesce(site_views, 0))::BIGINT AS site_views
FROM credit_names a JOIN credit_names b USING (slug) LEFT JOIN site USING (slug)
WHERE a.name < b.name
GROUP BY a.name, b.name
