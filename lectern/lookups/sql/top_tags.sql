SELECT tag, count(*) AS count FROM tag_rows
GROUP BY tag
ORDER BY count DESC, tag NULLS FIRST LIMIT 10
