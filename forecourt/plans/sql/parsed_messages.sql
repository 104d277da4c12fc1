SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS ad
FROM (
    SELECT
        market, msg_offset, key, value, try(decode(value)) AS text, make_timestamp(epoch_us(m.timestamp)) AS timestamp
    FROM (SELECT 'us' AS market, * FROM us_ad_messages UNION ALL SELECT 'eu', * FROM eu_ad_messages) AS m
)
