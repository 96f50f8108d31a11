SELECT speaker, slug, count(*) AS mentions
FROM (
    SELECT speaker, slug, ' ' || description AS padded,
        unnest(range(2, length(description) + 2)) AS place
    FROM register JOIN talks ON contains(description, speaker)
    WHERE NOT contains(coalesce(speakers, ''), speaker)
)
WHERE substr(padded, place, length(speaker)) = speaker
    AND NOT regexp_matches(
        substr(padded, place - 1, 1) || substr(padded, place + length(speaker), 1), '[\p{L}\p{Nd}_]'
    )
GROUP BY speaker, slug
