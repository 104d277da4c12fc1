-- uses: dedupe_listings
SELECT vin, count(*) AS Listings, count(DISTINCT car) AS Descriptions, max(alike) / count(*) AS MainShare
FROM (
    SELECT
        vin, (lower(trim(brandName, blanks)), lower(trim(modelName, blanks)), vf_ModelYear) AS car,
        count(*) OVER (PARTITION BY vin, car) AS alike
    FROM dedupe_listings, syntax
    WHERE vin IS NOT NULL AND brandName IS NOT NULL AND modelName IS NOT NULL AND vf_ModelYear IS NOT NULL
)
GROUP BY vin
HAVING Descriptions > 1
