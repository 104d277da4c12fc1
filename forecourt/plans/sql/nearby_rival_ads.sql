-- uses: latest_us_ads
WITH taken AS (
    SELECT id, price, manufacturer, more.year AS model_year, radians(more.lat) AS lat, radians(more.long) AS long
    FROM latest_us_ads
    WHERE abs(more.lat) <= 90 AND abs(more.long) <= 180 AND price > 0 AND price < 500000
        AND more.year IS NOT NULL AND manufacturer <> ''
)
SELECT a.id, a.price, count(b.id) AS rivals, min(b.price) AS lowest_price, avg(b.price) AS avg_price
FROM taken AS a
LEFT JOIN taken AS b ON a.manufacturer = b.manufacturer AND a.model_year = b.model_year AND a.id <> b.id
    AND 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.long - b.long) / 2) ^ 2
    ))) <= 50
GROUP BY ALL
