SELECT speaker, row_number() OVER career AS talk_no, slug, published_date,
    published_date - lag(published_date) OVER career AS days_since_previous, site_views,
    (sum(coalesce(site_views, 0)) OVER career)::BIGINT AS running_views
FROM credited JOIN dated_talks USING (slug) LEFT JOIN site USING (slug)
WHERE published_date IS NOT NULL
WINDOW career AS (PARTITION BY speaker ORDER BY published_date, slug)
