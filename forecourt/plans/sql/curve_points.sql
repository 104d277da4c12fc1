-- uses: clean_listings
SELECT
    modelName, brandName, vf_ModelYear, min(askPrice) AS MinPrice, max(askPrice) AS MaxPrice,
    round(avg(askPrice)) AS AvgPrice, count(*) AS TotalCars
FROM clean_listings
WHERE askPrice > 0 AND askPrice < 500000 AND vf_ModelYear < 2021
GROUP BY ALL
