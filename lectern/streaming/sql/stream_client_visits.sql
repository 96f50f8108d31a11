WITH paused AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
        OVER (PARTITION BY client_id ORDER BY requested_at) > 1800000000 AS after_break
    FROM calls WHERE client_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_break) OVER (PARTITION BY client_id ORDER BY requested_at) AS visit
    FROM paused
)
SELECT client_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS requests, count(*) FILTER (tool = 'get_talk') AS talk_requests
FROM numbered
GROUP BY client_id, visit
