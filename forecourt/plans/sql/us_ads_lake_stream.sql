-- uses: decode_us_ads
SELECT
    if(ad IS NULL, 'dead_letter', 'lake') AS destination, posting_date, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM decode_us_ads JOIN parsed_messages USING (msg_offset)
WHERE market = 'us'
GROUP BY ALL
