WITH listed AS (
    SELECT DISTINCT ON (id) * FROM talk_list WHERE id IS NOT NULL
    ORDER BY slug DESC NULLS LAST, speakers DESC NULLS LAST, title DESC NULLS LAST,
        url DESC NULLS LAST
),
accepted AS (
    SELECT listed.* FROM listed LEFT JOIN talks USING (slug)
    WHERE slug IS NOT NULL
    QUALIFY id = coalesce(_id, min(id) OVER (PARTITION BY slug))
),
merged AS (
    SELECT id AS _id, slug, speakers, title, tags,
        if(id IN (SELECT _id FROM talks), 'replaced', 'inserted') AS action
    FROM accepted LEFT JOIN delivered_tags USING (id)
    UNION ALL
    SELECT _id, slug, speakers, title, tags, 'kept' FROM talks ANTI JOIN accepted ON id = _id
),
merged_tags AS (SELECT slug, unnest(tags) AS tag FROM merged),
chosen AS (
    SELECT a.slug, b.slug AS watch_next
    FROM merged_tags a JOIN merged_tags b ON a.tag = b.tag AND a.slug <> b.slug
    GROUP BY a.slug, b.slug
    QUALIFY row_number() OVER (PARTITION BY a.slug ORDER BY count(*) DESC, b.slug) = 1
),
pieces AS (
    SELECT unnest(string_split(array_to_string(list_transform(
        regexp_extract_all(speakers, '(?s)[\p{L}\p{Nd}_]+|.'),
        lambda part: if(part IN ('and', '+'), ',', part)
    ), ''), ',')) AS piece
    FROM merged
),
extended AS (
    SELECT speaker FROM register
    UNION SELECT trim(piece, ' ') FROM pieces WHERE trim(piece, ' ') <> ''
),
listings AS (
    SELECT slug, list(speaker ORDER BY speaker) AS listed_under
    FROM extended JOIN merged ON contains(speakers, speaker)
    GROUP BY slug
)
SELECT _id, slug, title, action, watch_next, coalesce(listed_under, []) AS listed_under
FROM merged LEFT JOIN chosen USING (slug) LEFT JOIN listings USING (slug)
