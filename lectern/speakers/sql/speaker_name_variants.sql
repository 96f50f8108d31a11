WITH forms AS (
    SELECT speaker AS name, regexp_replace(trim(lower(speaker), ' '), ' +', ' ', 'g') AS plain
    FROM register WHERE length(plain) >= 8
)
SELECT a.name AS name_a, b.name AS name_b, (a.plain <> b.plain)::INTEGER AS distance
FROM forms a JOIN forms b ON a.name < b.name AND levenshtein(a.plain, b.plain) <= 4
-- That distance counts bytes. One edit of a character leaves both ends around it equal.
WHERE abs(length(a.plain) - length(b.plain)) <= 1 AND list_bool_or([
    left(a.plain, kept) = left(b.plain, kept)
        AND right(a.plain, greatest(length(a.plain), length(b.plain)) - kept - 1)
            = right(b.plain, greatest(length(a.plain), length(b.plain)) - kept - 1)
    FOR kept IN range(greatest(length(a.plain), length(b.plain)))
])
