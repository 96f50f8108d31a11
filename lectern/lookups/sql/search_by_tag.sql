SELECT title, speakers, url, tags, duration FROM talks
WHERE list_contains(tags, 'feminism')
ORDER BY slug LIMIT 3
