SELECT speaker, page_no,
    list(struct_pack(slug, title, url, duration, publishedAt) ORDER BY slug) AS talks
FROM (
    SELECT *, (row_number() OVER (PARTITION BY speaker ORDER BY slug) - 1) // 50 AS page_no
    FROM credited JOIN talks USING (slug)
)
GROUP BY speaker, page_no
