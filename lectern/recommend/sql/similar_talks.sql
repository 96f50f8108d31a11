WITH sized AS (SELECT *, count(*) OVER (PARTITION BY slug) AS size FROM tag_sets),
compared AS (
    SELECT a.slug, b.slug AS similar_slug, count(*) AS shared,
        shared / (a.size + b.size - shared) AS similarity
    FROM sized a JOIN sized b ON a.tag = b.tag AND a.slug <> b.slug
    GROUP BY a.slug, b.slug, a.size, b.size
)
SELECT slug,
    row_number() OVER (PARTITION BY slug ORDER BY similarity DESC, similar_slug) AS position,
    similar_slug, shared, similarity
FROM compared
QUALIFY position <= 5
