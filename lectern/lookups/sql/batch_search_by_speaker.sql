SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY slug) AS position,
    slug, title, speakers, url, publishedAt
FROM calls JOIN talks ON CASE
    WHEN regexp_full_match(argument, '[\p{L} ]*') THEN contains(lower(speakers), lower(argument))
    ELSE try(regexp_matches(speakers, argument, 'i'))
END
WHERE tool = 'search_by_speaker'
QUALIFY position <= coalesce(max_rows, 5)
