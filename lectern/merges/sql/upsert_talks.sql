WITH listed AS (
    SELECT DISTINCT ON (id) * FROM talk_list WHERE id IS NOT NULL
    ORDER BY slug DESC NULLS LAST, speakers DESC NULLS LAST, title DESC NULLS LAST,
        url DESC NULLS LAST
),
details AS (
    SELECT DISTINCT ON (id) * FROM talk_details
    ORDER BY description DESC NULLS LAST, duration DESC NULLS LAST, publishedAt DESC NULLS LAST
)
SELECT id AS _id, slug, speakers, title, url, description, duration, publishedAt, tags,
    if(id IN (SELECT _id FROM talks), 'replaced', 'inserted') AS action
FROM listed LEFT JOIN details USING (id) LEFT JOIN delivered_tags USING (id)
UNION ALL
SELECT *, 'kept' FROM talks ANTI JOIN listed ON id = _id
