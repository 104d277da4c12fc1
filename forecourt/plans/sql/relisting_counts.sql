-- uses: usable_listings
SELECT vin, count(*) AS count FROM usable_listings GROUP BY vin
