-- uses: decode_us_ads
SELECT manufacturer, count(*) AS NumOfCars FROM decode_us_ads WHERE condition = 'excellent' GROUP BY manufacturer
