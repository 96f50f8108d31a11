SELECT t.*, CASE WHEN chosen.slug IS NOT NULL THEN chosen END AS watch_next
FROM talks t
LEFT JOIN choices c ON c.slug = t.slug
LEFT JOIN talks chosen ON chosen.slug = c.watch_next
