WITH demand AS (
    SELECT lower(trim(argument, ' ')) AS topic, count(*) AS searches,
        count(DISTINCT client_id) AS clients, max(requested_at) AS last_searched_at
    FROM calls
    WHERE tool IN ('search_by_tag', 'search_by_keyword') AND topic <> ''
    GROUP BY topic
)
SELECT * FROM demand
ANTI JOIN (SELECT tags, lower(title) AS title, lower(description) AS description FROM talks)
    ON list_contains(tags, topic) OR contains(title, topic) OR contains(description, topic)
