WITH topics AS (
    SELECT DISTINCT lower(trim(argument, ' ')) AS topic FROM calls
    WHERE tool IN ('search_by_tag', 'search_by_keyword') AND topic <> ''
),
found AS (
    SELECT *, CASE
        WHEN list_contains(tags, topic) THEN 1
        WHEN contains(lower(title), topic) THEN 2
        WHEN contains(lower_description, topic) THEN 3
    END AS place
    FROM topics, (SELECT *, lower(description) AS lower_description FROM talks)
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY place, slug) AS position,
    slug, speakers, title, url, ['tag', 'title', 'description'][place] AS matched_by
FROM found
WHERE place IS NOT NULL
QUALIFY position <= 3
