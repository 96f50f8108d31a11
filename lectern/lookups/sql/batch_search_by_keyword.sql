SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY slug) AS position,
    slug, title, speakers, url, description
FROM calls JOIN (
    SELECT *, lower(title) AS lower_title, lower(description) AS lower_description FROM talks
) ON CASE
    WHEN regexp_full_match(argument, '[\p{L} ]*')
        THEN contains(lower_title, lower(argument)) OR contains(lower_description, lower(argument))
    ELSE try(regexp_matches(title, argument, 'i') OR regexp_matches(description, argument, 'i'))
END
WHERE tool = 'search_by_keyword'
QUALIFY position <= coalesce(max_rows, 5)
