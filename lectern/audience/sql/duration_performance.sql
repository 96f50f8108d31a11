WITH banded AS (
    SELECT coalesce(strftime(published_date, '%Y'), 'unknown') AS year_text, site_views, CASE
        WHEN duration_seconds < 360 THEN 'short'
        WHEN duration_seconds <= 1080 THEN 'medium'
        WHEN duration_seconds > 1080 THEN 'long'
        ELSE 'unknown'
    END AS length_band
    FROM dated_talks LEFT JOIN site USING (slug)
)
SELECT coalesce(year_text, 'all') AS year, coalesce(length_band, 'all') AS band,
    count(*) AS talk_count, count(site_views) AS viewed_talks, avg(site_views) AS mean_views
FROM banded
GROUP BY CUBE (year_text, length_band)
HAVING talk_count > 0
