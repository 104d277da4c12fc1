-- uses: combine_markets_stream
SELECT market, year, count(*) AS NumOfAds, round(avg(odometer)) AS AvgMileage
FROM combine_markets_stream
WHERE year IS NOT NULL
GROUP BY ALL
