-- uses: listings_per_delivery, dedupe_listings
WITH winners AS (
    SELECT * EXCLUDE (delivered)
    FROM listings_per_delivery
    QUALIFY row_number() OVER (PARTITION BY vin, firstSeen ORDER BY lastSeen DESC, delivered DESC) = 1
)
SELECT *, 'kept' AS action FROM (FROM winners INTERSECT FROM dedupe_listings)
UNION ALL
SELECT *, CASE WHEN EXISTS (
    FROM dedupe_listings AS s WHERE s.vin IS NOT DISTINCT FROM w.vin AND s.firstSeen IS NOT DISTINCT FROM w.firstSeen
) THEN 'updated' ELSE 'inserted' END
FROM (FROM winners EXCEPT FROM dedupe_listings) AS w
