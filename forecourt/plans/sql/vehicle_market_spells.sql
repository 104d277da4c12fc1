-- uses: dedupe_listings
WITH taken AS (
    SELECT * FROM dedupe_listings WHERE vin IS NOT NULL AND firstSeen <= lastSeen
), starts AS (
    SELECT l.vin, l.firstSeen AS SpellStart
    FROM taken AS l ANTI JOIN taken AS e ON e.vin = l.vin AND l.firstSeen - 1 BETWEEN e.firstSeen AND e.lastSeen
)
SELECT t.vin, SpellStart, max(lastSeen) AS SpellEnd, count(*) AS Listings, count(DISTINCT dealerId) AS Dealers
FROM taken AS t ASOF JOIN starts AS s ON t.vin = s.vin AND t.firstSeen >= s.SpellStart
GROUP BY ALL
