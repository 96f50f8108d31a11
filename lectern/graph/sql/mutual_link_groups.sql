WITH RECURSIVE partners AS (FROM links INTERSECT SELECT target, source FROM links),
reach AS (
    SELECT slug, slug AS other FROM talks
    UNION
    SELECT slug, target FROM reach JOIN partners ON source = other
)
SELECT slug, min(other) AS group_slug, count(*) AS group_size FROM reach GROUP BY slug
