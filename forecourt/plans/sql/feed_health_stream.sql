-- uses: parsed_messages
SELECT
    market, date_trunc('hour', timestamp) AS hour_start, count(*) AS messages,
    count(*) FILTER (ad IS NULL) AS unreadable, coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
    coalesce(max(octet_length(value)), 0) AS max_bytes
FROM parsed_messages
GROUP BY ALL
