SELECT yt_id, count(*) AS points, max(day) AS last_day,
    (points * sum(days * views::HUGEINT) - sum(days) * sum(views))
        / (points * sum(days * days) - sum(days) * sum(days)) AS views_per_day,
    avg(views) + views_per_day * (7 - avg(days)) AS forecast_views
FROM (SELECT *, day - max(day) OVER (PARTITION BY yt_id) AS days FROM daily_readings)
GROUP BY yt_id
HAVING points >= 3
