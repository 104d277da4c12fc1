-- uses: converted_listings
SELECT
    * EXCLUDE (AddedCars),
    AvgPrice - lead(AvgPrice) OVER (PARTITION BY modelName, brandName ORDER BY vf_ModelYear) AS PriceDiff,
    AddedCars
FROM (
    SELECT
        modelName, brandName, vf_ModelYear, min(askPrice) AS MinPrice, max(askPrice) AS MaxPrice,
        round(avg(askPrice)) AS AvgPrice, count(*) AS TotalCars, count(*) FILTER (delivered) AS AddedCars
    FROM converted_listings
    WHERE askPrice > 0 AND askPrice < 500000 AND vf_ModelYear < 2021
    GROUP BY ALL
)
