-- uses: decode_us_ads
SELECT decode(key) AS key, a.timestamp, a.* EXCLUDE (msg_offset, timestamp)
FROM decode_us_ads AS a
JOIN (
    SELECT key, min(msg_offset) AS first_offset FROM parsed_messages WHERE market = 'us' GROUP BY key, value, timestamp
) ON msg_offset = first_offset
