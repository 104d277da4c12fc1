-- uses: publish_price_decline
SELECT DISTINCT brandName, modelName, vf_ModelYear, AvgPrice, PriceDiff, TotalCars
FROM publish_price_decline
WHERE modelName = 'Corolla'
