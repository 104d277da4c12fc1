-- uses: parsed_messages
SELECT *, (epoch_us(newest_before) - epoch_us(timestamp)) / 1e6 AS late_seconds
FROM (
    SELECT
        msg_offset, timestamp,
        max(timestamp) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM parsed_messages
    WHERE market = 'us'
)
WHERE late_seconds > 60
