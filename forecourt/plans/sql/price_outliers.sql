-- uses: dedupe_listings
SELECT
    *, CASE WHEN askPrice < Q1 - 1.5 * (Q3 - Q1) THEN 'low' WHEN askPrice > Q3 + 1.5 * (Q3 - Q1) THEN 'high' END AS side
FROM (
    SELECT
        vin, firstSeen, modelName, brandName, vf_ModelYear, askPrice,
        quantile_cont(askPrice, 0.25) OVER rivals AS Q1, quantile_cont(askPrice, 0.75) OVER rivals AS Q3
    FROM dedupe_listings
    WHERE askPrice > 0 AND modelName IS NOT NULL AND brandName IS NOT NULL AND vf_ModelYear IS NOT NULL
    WINDOW rivals AS (PARTITION BY modelName, brandName, vf_ModelYear)
)
WHERE side IS NOT NULL
