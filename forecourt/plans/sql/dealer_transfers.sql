-- uses: dedupe_listings
WITH taken AS (SELECT * FROM dedupe_listings WHERE dealerId IS NOT NULL)
SELECT
    p.dealerId AS FromDealer, l.dealerId AS ToDealer, count(*) AS Moves, count(DISTINCT l.vin) AS Vehicles,
    avg(l.askPrice - p.askPrice)
        FILTER (l.askPrice > 0 AND l.askPrice < 500000 AND p.askPrice > 0 AND p.askPrice < 500000) AS AvgPriceChange
FROM taken AS l ASOF JOIN taken AS p ON l.vin = p.vin AND l.firstSeen > p.firstSeen
GROUP BY ALL
HAVING FromDealer <> ToDealer
