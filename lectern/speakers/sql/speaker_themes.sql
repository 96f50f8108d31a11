SELECT speaker, row_number() OVER (PARTITION BY speaker ORDER BY count(*) DESC, tag) AS position,
    tag, count(*) AS tagged_talks, count(*) / all_talks AS share
FROM (SELECT *, count(*) OVER (PARTITION BY speaker) AS all_talks FROM credited)
JOIN clean_tags USING (slug)
GROUP BY speaker, tag, all_talks
QUALIFY position <= 3
