SELECT stray.tag, lower(trim(stray.tag, ' ')) AS clean_tag, count(*) AS talk_count,
    count(*) - count(clean.tag) AS hidden_talks
FROM tag_sets stray
LEFT JOIN tag_sets clean ON clean.slug = stray.slug AND clean.tag = lower(trim(stray.tag, ' '))
WHERE stray.tag <> clean_tag
GROUP BY stray.tag
