WITH listed AS (SELECT DISTINCT id, related_id FROM related_videos WHERE id <> related_id),
cards AS (
    SELECT _id, struct_pack(slug, title, speakers, site_views) AS card
    FROM talks LEFT JOIN site USING (slug)
)
SELECT t.slug,
    list_filter(
        list(card ORDER BY card.site_views DESC NULLS LAST, card.slug), lambda c: c IS NOT NULL
    ) AS related,
    count(related_id) - count(cards._id) AS unresolved
FROM talks t LEFT JOIN listed ON id = t._id LEFT JOIN cards ON cards._id = related_id
GROUP BY t.slug
