WITH RECURSIVE walks AS (
    SELECT slug, [slug] AS visited, watch_next AS upcoming FROM choices
    UNION ALL
    SELECT walks.slug, visited || [upcoming], watch_next
    FROM walks JOIN choices ON choices.slug = upcoming
    WHERE NOT list_contains(visited, upcoming)
),
ends AS (
    SELECT slug, list_position(visited, upcoming) - 1 AS steps_to_loop,
        list_min(visited[steps_to_loop + 1:]) AS loop_slug
    FROM walks WHERE list_contains(visited, upcoming)
)
SELECT *, count(*) OVER (PARTITION BY loop_slug) AS trapped_talks FROM ends
