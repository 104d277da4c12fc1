-- uses: delivered_listings, dedupe_vehicles
SELECT
    s.vin, s.firstSeen,
    row_number() OVER (PARTITION BY s.vin, s.firstSeen ORDER BY abs(c.mileage - s.mileage), c.vin)::INTEGER AS place,
    c.vin AS ComparableVin, abs(c.mileage - s.mileage) AS MileageGap, c.askPrice AS ComparablePrice
FROM delivered_listings AS s JOIN dedupe_vehicles AS c USING (brandName, modelName, vf_ModelYear)
WHERE s.vin <> c.vin
    AND NOT s.isNew AND s.mileage > 0 AND s.askPrice > 0 AND s.askPrice < 500000
    AND NOT c.isNew AND c.mileage > 0 AND c.askPrice > 0 AND c.askPrice < 500000
QUALIFY place <= 5
