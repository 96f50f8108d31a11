WITH sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM tag_sets)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS talks_both,
    talks_both * (SELECT count(DISTINCT slug) FROM tag_sets) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.slug = b.slug AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size
HAVING talks_both >= 3
