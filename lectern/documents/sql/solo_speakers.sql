SELECT _id, speakers FROM speaker_names
WHERE NOT regexp_matches(speakers, ',|\+|(^|[^\p{L}\p{Nd}_])and([^\p{L}\p{Nd}_]|$)')
