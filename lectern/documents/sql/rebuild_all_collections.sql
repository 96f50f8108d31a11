WITH enriched AS (SELECT speaker FROM credited LEFT JOIN platform_rows USING (slug))
SELECT 'build_catalogue' AS job, count(*) AS documents, NULL::BIGINT AS nested_talks FROM catalogue
UNION ALL SELECT 'attach_platform_data', count(*), NULL FROM platform_rows
UNION ALL SELECT 'watch_next', count(*), NULL FROM talks
UNION ALL SELECT 'solo_speakers', count(*), NULL FROM speaker_names
    WHERE NOT regexp_matches(speakers, ',|\+|(^|[^\p{L}\p{Nd}_])and([^\p{L}\p{Nd}_]|$)')
UNION ALL SELECT 'speaker_talks', count(DISTINCT speaker), count(*) FROM credited
UNION ALL SELECT 'speaker_platform_stats', count(DISTINCT speaker), count(*) FROM enriched
UNION ALL SELECT 'speaker_full_documents', count(DISTINCT speaker), count(*) FROM enriched
UNION ALL SELECT 'talk_full_documents', count(*), NULL FROM platform_rows
