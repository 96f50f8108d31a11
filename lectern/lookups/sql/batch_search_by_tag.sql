SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY slug) AS position,
    slug, title, speakers, url, tags, duration
FROM calls JOIN tag_sets ON tag = lower(argument) JOIN talks USING (slug)
WHERE tool = 'search_by_tag'
QUALIFY position <= coalesce(max_rows, 5)
