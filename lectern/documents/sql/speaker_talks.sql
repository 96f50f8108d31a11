SELECT speaker, list(struct_pack(slug, title, url, duration, publishedAt) ORDER BY slug) AS talks
FROM credited JOIN talks USING (slug)
GROUP BY speaker
