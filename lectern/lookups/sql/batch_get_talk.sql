SELECT request_id, _id IS NOT NULL AS found, argument AS slug,
    speakers, title, url, description, duration, publishedAt, tags
FROM calls LEFT JOIN talks ON talks.slug = argument
WHERE tool = 'get_talk'
