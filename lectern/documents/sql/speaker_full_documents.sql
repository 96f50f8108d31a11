SELECT speaker, list(
    struct_pack(duration, publishedAt, slug, title, url, statistics := {
        'viewCount_site': site_views, 'viewCount_yt': counts[1], 'commentCount_yt': counts[2],
        'likeCount_yt': counts[3], 'favoriteCount_yt': counts[4]
    })
    ORDER BY slug, list_transform(counts, lambda n: coalesce(n, -1)) NULLS FIRST
) AS talks
FROM credited
JOIN talks USING (slug)
LEFT JOIN (SELECT slug, counts FROM counted_platform_rows) USING (slug)
LEFT JOIN site USING (slug)
GROUP BY speaker
