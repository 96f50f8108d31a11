WITH RECURSIVE shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share FROM links),
ranks AS (
    SELECT 0 AS iteration, slug, 1 / count(*) OVER () AS score FROM talks
    UNION ALL
    SELECT iteration + 1, slug,
        (0.15 + 0.85 * sum(if(slug IN (SELECT source FROM links), 0, score)) OVER ())
            / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM ranks LEFT JOIN (
        SELECT target AS slug, sum(score * share) AS received
        FROM shares JOIN ranks ON slug = source GROUP BY target
    ) USING (slug)
    WHERE iteration < 20
)
SELECT slug, score FROM ranks WHERE iteration = 20
