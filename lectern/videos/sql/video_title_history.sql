WITH seen AS (
    SELECT id AS yt_id, snippet.title, fetched_at, row_number() OVER fetches AS place,
        snippet.title IS DISTINCT FROM lag(snippet.title) OVER fetches AS renamed
    FROM fetched_records
    WHERE id IS NOT NULL AND snippet.title IS NOT NULL
    WINDOW fetches AS (PARTITION BY id ORDER BY fetched_at, response_id, position)
)
SELECT yt_id, version, title, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY yt_id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM (
    SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY yt_id ORDER BY place) AS version
    FROM seen
)
GROUP BY yt_id, version, title
