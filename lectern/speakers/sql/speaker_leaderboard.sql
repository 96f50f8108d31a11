SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY sum(all_views) DESC, speaker) AS position,
    speaker, count(*) AS talk_count, sum(all_views)::BIGINT AS total_views
FROM credited JOIN audience USING (slug)
WHERE year IS NOT NULL
GROUP BY year, speaker
QUALIFY position <= 10
