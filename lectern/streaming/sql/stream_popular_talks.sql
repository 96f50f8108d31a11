SELECT to_timestamp((epoch_us(requested_at) // 21600000000 - earlier) * 21600) AS window_start,
    slug, title, count(*) AS opens
FROM (SELECT *, unnest(range(4)) AS earlier FROM calls) JOIN talks ON slug = argument
WHERE tool = 'get_talk'
GROUP BY ALL
HAVING opens >= 3
