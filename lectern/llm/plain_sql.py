"""DuckDB reference queries for the jobs with a fully specified result. Not designed to scale."""

EXACT_DUPLICATE_REPORT_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER equals AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER equals = 1 AS kept, text_sha256
FROM hashed
WINDOW equals AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, sizes WHERE item_id IS NULL OR size = least(len(words), 10)),
hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.place, d.place + d.size)) AS word
    FROM windows d JOIN windows b USING (phrase)
    WHERE d.item_id IS NULL AND b.item_id IS NOT NULL),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE item_id IS NULL
"""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    if(row_number() OVER equals = 1, 'response', 'revisit') AS record_type,
    if(row_number() OVER equals = 1, NULL, first_value(page_id) OVER equals) AS refers_to
FROM hashed
WINDOW equals AS (PARTITION BY digest ORDER BY page_id NULLS LAST)
"""
