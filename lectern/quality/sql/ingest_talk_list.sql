SELECT *, CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN NOT regexp_full_match(id, '[0-9]+') THEN 'bad_id'
    WHEN slug IS NULL THEN 'null_slug'
    WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'id_conflict'
    WHEN count(*) OVER (PARTITION BY slug) > 1 THEN 'slug_conflict'
END AS reject_reason
FROM (SELECT id, slug, speakers, title, url, count(*) AS copies FROM talk_list GROUP BY ALL)
