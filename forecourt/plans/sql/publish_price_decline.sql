-- uses: curve_points
SELECT
    *, AvgPrice - lead(AvgPrice) OVER (ORDER BY modelName NULLS FIRST, brandName NULLS FIRST, vf_ModelYear) AS PriceDiff
FROM curve_points
