-- uses: dedupe_vehicles, latest_us_ads
WITH dealers AS (
    SELECT
        lower(trim(brandName, blanks)) AS brand, vf_ModelYear AS model_year, count(*) AS n, median(askPrice) AS middle
    FROM dedupe_vehicles, syntax
    WHERE NOT isNew AND askPrice > 0 AND askPrice < 500000
    GROUP BY ALL
), ads AS (
    SELECT more.brand AS brand, more.year AS model_year, count(*) AS n, median(price) AS middle
    FROM latest_us_ads
    WHERE price > 0 AND price < 500000
    GROUP BY ALL
)
SELECT
    brand, model_year AS year, d.n AS DealerCars, a.n AS AdCars, d.middle AS DealerMedian, a.middle AS AdMedian,
    d.middle / a.middle AS PriceRatio
FROM dealers AS d JOIN ads AS a USING (brand, model_year)
