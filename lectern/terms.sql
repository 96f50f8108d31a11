-- Terms that several statements use.
WITH
link_counts AS (
    SELECT *, try_cast(regexp_extract(viewedCount, '^[0-9]{1,15}$') AS BIGINT) AS views
    FROM related_videos
),
site AS (SELECT slug, max(views) AS site_views FROM link_counts GROUP BY slug),
video_counts AS (
    SELECT id AS yt_id, snippet.channelId AS channel_id,
        try_cast(regexp_extract(statistics.viewCount, '^[0-9]{1,15}$') AS BIGINT) AS views,
        try_cast(regexp_extract(statistics.likeCount, '^[0-9]{1,15}$') AS BIGINT) AS likes,
        try_cast(regexp_extract(statistics.commentCount, '^[0-9]{1,15}$') AS BIGINT) AS comments
    FROM video_stats
),
platform AS (
    SELECT slug, max(views) AS platform_views, max(likes) AS likes, max(comments) AS comments
    FROM video_matches JOIN video_counts USING (yt_id)
    GROUP BY slug
),
dated_talks AS (
    SELECT *,
        try_cast(regexp_extract(duration, '^[0-9]{1,15}$') AS BIGINT) AS duration_seconds,
        CASE WHEN publishedAt NOT LIKE '0000%'
            THEN try_cast(regexp_extract(publishedAt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
        END AS published_date,
        year(published_date)::INTEGER AS year
    FROM talks
),
audience AS (
    SELECT *, coalesce(site_views, 0) + coalesce(platform_views, 0) AS all_views
    FROM dated_talks LEFT JOIN site USING (slug) LEFT JOIN platform USING (slug)
),
register AS (
    SELECT DISTINCT speakers AS speaker FROM speaker_names WHERE trim(speakers, ' ') <> ''
),
credited AS (SELECT speaker, slug FROM register JOIN talks ON contains(speakers, speaker)),
credit_pieces AS (
    SELECT slug, unnest(string_split(array_to_string(list_transform(
        regexp_extract_all(speakers, '(?s)[\p{L}\p{Nd}_]+|.'),
        lambda part: if(part IN ('and', '+'), ',', part)
    ), ''), ',')) AS piece
    FROM talks
),
credit_names AS (
    SELECT DISTINCT slug, trim(piece, ' ') AS name FROM credit_pieces WHERE trim(piece, ' ') <> ''
),
tag_rows AS (SELECT slug, unnest(tags) AS tag FROM talks),
tag_sets AS (SELECT DISTINCT slug, tag FROM tag_rows WHERE tag IS NOT NULL),
clean_tags AS (
    SELECT DISTINCT slug, lower(trim(tag, ' ')) AS tag FROM tag_rows WHERE trim(tag, ' ') <> ''
),
tag_scores AS (
    SELECT a.slug, b.slug AS other, count(*) AS score
    FROM tag_rows a JOIN tag_rows b ON a.tag = b.tag AND a.slug <> b.slug
    GROUP BY ALL
),
choices AS (
    SELECT slug, other AS watch_next, score FROM tag_scores
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY score DESC, other) = 1
),
delivered_tags AS (
    SELECT id, list_filter(list(tag ORDER BY tag), lambda t: t IS NOT NULL) AS tags
    FROM talk_tags GROUP BY id
),
delivered_links AS (
    SELECT id, list_filter(list(related_id ORDER BY related_id), lambda r: r IS NOT NULL) AS related
    FROM related_videos GROUP BY id
),
catalogue AS (
    SELECT id AS _id, slug, speakers, title, url, description, duration, publishedAt, tags, related
    FROM talk_list
    LEFT JOIN talk_details USING (id)
    LEFT JOIN delivered_tags USING (id)
    LEFT JOIN delivered_links USING (id)
),
platform_rows AS (
    SELECT c.*, m.yt_id, m.yt_title, v.snippet AS yt_snippet, v.statistics AS yt_statistics
    FROM catalogue c
    LEFT JOIN video_matches m ON m.slug = c.slug
    LEFT JOIN video_stats v ON v.id = m.yt_id
),
counted_platform_rows AS (
    SELECT *, list_transform(
        [yt_statistics.viewCount, yt_statistics.commentCount,
            yt_statistics.likeCount, yt_statistics.favoriteCount],
        lambda raw: try_cast(regexp_extract(raw, '^[0-9]{1,15}$') AS BIGINT)
    ) AS counts
    FROM platform_rows
),
links AS (
    SELECT DISTINCT a.slug AS source, b.slug AS target
    FROM related_videos r JOIN talks a ON a._id = r.id JOIN talks b ON b._id = r.related_id
    WHERE r.id <> r.related_id
),
responses AS (SELECT DISTINCT ON (response_id) * FROM stats_responses),
fetched_records AS (
    SELECT response_id, position, fetched_at, item.id, item.snippet, item.statistics
    FROM (SELECT *, unnest(items) AS item, unnest(range(len(items))) AS position FROM responses)
),
readings AS (
    SELECT id AS yt_id, fetched_at, response_id, position, statistics.viewCount::BIGINT AS views,
        make_timestamp(epoch_us(fetched_at))::DATE AS day
    FROM fetched_records
    WHERE id IS NOT NULL AND regexp_full_match(statistics.viewCount, '[0-9]{1,15}')
),
daily_readings AS (
    SELECT DISTINCT ON (yt_id, day) yt_id, day, views FROM readings
    ORDER BY fetched_at DESC, response_id DESC, position DESC
),
sightings AS (
    SELECT playlistId, fetched_at, page_id, position,
        item.snippet.resourceId.videoId AS video_id, item.snippet.title
    FROM (
        SELECT *, unnest(items) AS item, unnest(range(len(items))) AS position FROM playlist_pages
    )
    WHERE video_id IS NOT NULL
),
latest_pages AS (
    SELECT DISTINCT ON (crawl_id, playlistId, pageToken) * FROM playlist_pages
    ORDER BY fetched_at DESC, page_id DESC
),
calls AS (SELECT DISTINCT * FROM lookup_requests)
