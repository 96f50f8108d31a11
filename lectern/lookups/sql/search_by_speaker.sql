SELECT title, speakers, url, publishedAt FROM talks
WHERE regexp_matches(speakers, 'élvane tormiquel', 'i')
ORDER BY slug LIMIT 5
