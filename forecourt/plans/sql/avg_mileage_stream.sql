-- uses: decode_us_ads
SELECT year, round(avg(odometer)) AS AvgMileage FROM decode_us_ads WHERE year IS NOT NULL GROUP BY year
