SELECT slug,
    (SELECT count(*) FROM links WHERE source = slug) AS links_out,
    (SELECT count(*) FROM links WHERE target = slug) AS links_in,
    (SELECT count(*) FROM (FROM links INTERSECT SELECT target, source FROM links)
        WHERE source = slug) AS mutual_links
FROM talks
