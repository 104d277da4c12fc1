-- uses: checked_us_ads, publish_price_decline
SELECT msg_offset, id, price, AvgPrice, TotalCars, price / AvgPrice AS PriceRatio
FROM checked_us_ads
JOIN (
    SELECT *, lower(trim(brandName, blanks)) AS brand_key, lower(trim(modelName, blanks)) AS model_key
    FROM publish_price_decline, syntax
) ON more.brand = brand_key AND more.model = model_key AND more.year = vf_ModelYear
QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY TotalCars DESC, AvgPrice) = 1
    AND price > 0 AND price < 0.5 * AvgPrice
