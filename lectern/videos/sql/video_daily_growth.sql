SELECT *, views - lag(views) OVER series AS gain, day - lag(day) OVER series AS days_elapsed
FROM daily_readings
WINDOW series AS (PARTITION BY yt_id ORDER BY day)
