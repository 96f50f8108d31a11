SELECT slug, _id, speakers, title, url, description, duration, publishedAt, tags, yt_id, watch_next,
    {
        'viewCount_yt': counts[1], 'commentCount_yt': counts[2], 'likeCount_yt': counts[3],
        'favoriteCount_yt': counts[4], 'viewCount_site': site_views
    } AS statistics
FROM counted_platform_rows LEFT JOIN choices USING (slug) LEFT JOIN site USING (slug)
