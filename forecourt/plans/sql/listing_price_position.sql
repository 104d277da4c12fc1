-- uses: dedupe_listings, curve_points
SELECT
    vin, firstSeen, askPrice, AvgPrice, askPrice / nullif(AvgPrice, 0) AS PriceRatio,
    (rank() OVER (rivals ORDER BY askPrice) - 1) / count(*) OVER rivals AS CheaperShare
FROM dedupe_listings JOIN curve_points USING (modelName, brandName, vf_ModelYear)
WHERE askPrice > 0 AND askPrice < 500000
WINDOW rivals AS (PARTITION BY modelName, brandName, vf_ModelYear)
