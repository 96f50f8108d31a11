SELECT title, speakers, url, description FROM talks
WHERE regexp_matches(title, 'écolume|tidal (clock|garden)', 'i')
    OR regexp_matches(description, 'écolume|tidal (clock|garden)', 'i')
ORDER BY slug LIMIT 5
