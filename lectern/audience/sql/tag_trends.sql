WITH years AS (SELECT year, count(*) AS all_talks FROM dated_talks GROUP BY year),
shares AS (
    SELECT tag, year, count(*) AS talk_count, count(*) / all_talks AS share
    FROM clean_tags JOIN dated_talks USING (slug) JOIN years USING (year)
    GROUP BY tag, year, all_talks
)
SELECT s.*, if(y.year IS NULL, NULL, coalesce(p.share, 0)) AS previous_share
FROM shares s
LEFT JOIN years y ON y.year = s.year - 1
LEFT JOIN shares p ON p.tag = s.tag AND p.year = s.year - 1
