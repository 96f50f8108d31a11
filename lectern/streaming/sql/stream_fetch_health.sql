SELECT to_timestamp(epoch_us(fetched_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS responses, count(error) AS failed, count(*) FILTER (error.code = 403) AS over_quota,
    sum(len(regexp_extract_all(requested_ids, '[^,]+')))::BIGINT AS ids_asked,
    sum(coalesce(len(items), 0))::BIGINT AS items_returned
FROM responses
GROUP BY hour_start
