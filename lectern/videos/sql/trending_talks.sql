WITH weekly AS (
    SELECT yt_id, date_trunc('week', day)::DATE AS week_start,
        list(views ORDER BY fetched_at, response_id, position) AS counts
    FROM readings GROUP BY ALL
),
gains AS (
    SELECT week_start, slug, title, sum(counts[-1] - counts[1])::BIGINT AS gain
    FROM weekly
    JOIN (SELECT DISTINCT slug, yt_id FROM video_matches) USING (yt_id)
    JOIN talks USING (slug)
    GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, slug) AS position,
    slug, title, gain
FROM gains
WHERE gain > 0
QUALIFY position <= 10
