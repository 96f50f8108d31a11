SELECT speaker, list(
    struct_pack(duration, publishedAt, slug, title, url, yt_statistics)
    ORDER BY slug, yt_statistics IS NOT NULL,
        yt_statistics.viewCount NULLS FIRST, yt_statistics.commentCount NULLS FIRST,
        yt_statistics.likeCount NULLS FIRST, yt_statistics.favoriteCount NULLS FIRST
) AS talks
FROM credited
JOIN talks USING (slug)
LEFT JOIN (SELECT slug, yt_statistics FROM platform_rows) USING (slug)
GROUP BY speaker
