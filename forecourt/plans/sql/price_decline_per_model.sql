-- uses: curve_points
SELECT *, AvgPrice - lead(AvgPrice) OVER (PARTITION BY modelName, brandName ORDER BY vf_ModelYear) AS PriceDiff
FROM curve_points
