-- uses: price_decline_per_model
SELECT
    modelName, brandName, count(*) AS ModelYears, max(AvgPrice) FILTER (id = 0) AS NewestPrice,
    round(avg(PriceDiff) FILTER (id BETWEEN 1 AND 4)) AS AvgDeclineEarly,
    round(avg(PriceDiff) FILTER (id >= 5)) AS AvgDeclineLate
FROM (
    SELECT *, row_number() OVER (PARTITION BY modelName, brandName ORDER BY vf_ModelYear DESC) - 1 AS id
    FROM price_decline_per_model
)
GROUP BY ALL
