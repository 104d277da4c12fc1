-- uses: dedupe_listings
SELECT
    brandName, modelName, count(*) AS Listings, exp(regr_intercept(log_price, age)) AS PriceAtAgeZero,
    exp(regr_slope(log_price, age)) AS YearlyRetention
FROM (
    SELECT brandName, modelName, ln(askPrice) AS log_price, year(firstSeen) - vf_ModelYear AS age
    FROM dedupe_listings
    WHERE NOT isNew AND askPrice > 0 AND askPrice < 500000 AND brandName IS NOT NULL AND modelName IS NOT NULL
)
WHERE age >= 0
GROUP BY ALL
HAVING count(DISTINCT age) >= 2
