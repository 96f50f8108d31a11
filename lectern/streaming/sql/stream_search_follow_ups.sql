SELECT s.request_id AS search_id, o.request_id AS open_id, s.tool, s.argument,
    s.requested_at AS searched_at, o.argument AS slug
FROM calls s JOIN calls o USING (client_id)
WHERE s.tool IN ('search_by_tag', 'search_by_speaker', 'search_by_keyword') AND o.tool = 'get_talk'
    AND epoch_us(o.requested_at) - epoch_us(s.requested_at) BETWEEN 1 AND 600000000
