-- uses: checked_us_ads, typed_eu_ads
WITH us AS (
    SELECT
        more.brand AS brand, more.year AS model_year, count(*) AS n, avg(odometer) FILTER (odometer > 0) AS miles,
        avg(price) FILTER (price > 0 AND price < 500000) AS mean_price
    FROM checked_us_ads
    GROUP BY ALL
), eu AS (
    SELECT
        brand, year AS model_year, count(*) AS n, avg(odometer / 1.609344) FILTER (odometer > 0) AS miles,
        avg(price) FILTER (price > 0 AND price < 500000) AS mean_price
    FROM typed_eu_ads
    GROUP BY ALL
)
SELECT
    brand, model_year AS year, coalesce(us.n, 0) AS UsAds, coalesce(eu.n, 0) AS EuAds, us.miles AS UsAvgMiles,
    eu.miles AS EuAvgMiles, us.mean_price AS UsAvgPrice, eu.mean_price AS EuAvgPrice
FROM us FULL JOIN eu USING (brand, model_year)
WHERE brand IS NOT NULL AND model_year IS NOT NULL
