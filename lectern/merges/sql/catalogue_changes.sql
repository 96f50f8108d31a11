WITH compared AS (
    SELECT coalesce(t._id, l.id) AS _id,
        CASE WHEN t._id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'withdrawn' ELSE 'changed' END
            AS change,
        if(change = 'changed', [
            if(l.slug IS DISTINCT FROM t.slug, 'slug', NULL),
            if(l.speakers IS DISTINCT FROM t.speakers, 'speakers', NULL),
            if(l.title IS DISTINCT FROM t.title, 'title', NULL),
            if(l.url IS DISTINCT FROM t.url, 'url', NULL),
            if(d.id = l.id AND d.description IS DISTINCT FROM t.description, 'description', NULL),
            if(d.id = l.id AND d.duration IS DISTINCT FROM t.duration, 'duration', NULL),
            if(d.id = l.id AND d.publishedAt IS DISTINCT FROM t.publishedAt, 'publishedAt', NULL),
            if(list_sort(list_distinct(coalesce(g.tags, [])))
                <> list_sort(list_distinct(coalesce(t.tags, []))), 'tags', NULL)
        ], []) AS fields
    FROM (SELECT * FROM talk_list WHERE id IS NOT NULL) l
    LEFT JOIN talk_details d ON d.id = l.id
    LEFT JOIN delivered_tags g ON g.id = l.id
    FULL JOIN talks t ON t._id = l.id
)
SELECT _id, change, list_sort(list_distinct(flatten(list(fields)))) AS changed_fields
FROM compared
GROUP BY _id, change
HAVING change <> 'changed' OR len(changed_fields) > 0
