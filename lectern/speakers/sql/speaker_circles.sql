WITH RECURSIVE reach AS (
    SELECT name, name AS other FROM credit_names
    UNION
    SELECT reach.name, b.name
    FROM reach JOIN credit_names a ON a.name = other JOIN credit_names b ON b.slug = a.slug
)
SELECT name, min(other) AS circle, count(*) AS circle_size FROM reach GROUP BY name
