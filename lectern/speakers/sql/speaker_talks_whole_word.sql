SELECT speaker, slug, speakers AS credit FROM credited JOIN talks USING (slug)
WHERE regexp_matches(
    speakers, '(^|[^\p{L}\p{Nd}_])' || regexp_escape(speaker) || '([^\p{L}\p{Nd}_]|$)'
)
