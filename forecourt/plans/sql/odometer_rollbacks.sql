-- uses: dedupe_listings
WITH taken AS (SELECT * FROM dedupe_listings WHERE isNew OR mileage <> 0)
SELECT l.vin, l.firstSeen, l.dealerId, l.mileage, max(e.mileage) AS EarlierMax, max(e.mileage) - l.mileage AS MilesLost
FROM taken AS l JOIN taken AS e ON e.vin = l.vin AND e.firstSeen < l.firstSeen AND e.mileage > l.mileage
GROUP BY l.vin, l.firstSeen, l.dealerId, l.mileage
