-- uses: decode_us_ads
WITH offers AS (
    SELECT * FROM decode_us_ads WHERE id IS NOT NULL AND price > 0 AND price < 500000
), taken AS (
    SELECT o.*
    FROM offers AS o ANTI JOIN offers AS e ON e.id = o.id AND e.msg_offset < o.msg_offset AND e.timestamp >= o.timestamp
)
SELECT *, (1 - price / old_price) * 100 AS drop_pct
FROM (
    SELECT msg_offset, id, timestamp, lag(price) OVER (PARTITION BY id ORDER BY msg_offset) AS old_price, price
    FROM taken
)
WHERE price < old_price
