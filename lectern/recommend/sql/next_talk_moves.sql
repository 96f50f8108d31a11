WITH steps AS (
    SELECT lag(slug) OVER history AS source, slug AS target,
        epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER history AS pause
    FROM calls JOIN talks ON slug = argument
    WHERE tool = 'get_talk' AND client_id IS NOT NULL
    WINDOW history AS (PARTITION BY client_id ORDER BY requested_at, request_id)
),
made AS (SELECT source, target FROM steps WHERE source <> target AND pause <= 30 * 60000000),
commonest AS (
    SELECT source, target AS top_next, count(*) AS to_top_next FROM made
    GROUP BY source, target
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, target) = 1
)
SELECT m.source AS slug, count(*) AS moves, top_next, to_top_next, watch_next,
    count(*) FILTER (m.target = watch_next) AS to_watch_next, count(l.target) AS to_related
FROM made m
JOIN commonest ON commonest.source = m.source
LEFT JOIN choices ON choices.slug = m.source
LEFT JOIN links l ON l.source = m.source AND l.target = m.target
GROUP BY m.source, top_next, to_top_next, watch_next
