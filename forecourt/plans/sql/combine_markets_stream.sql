-- uses: checked_us_ads, decode_eu_ads
SELECT 'us' AS market, * EXCLUDE (timestamp, more, is_vin_valid) REPLACE (more.year AS year), timestamp
FROM checked_us_ads
UNION ALL BY NAME
SELECT 'eu' AS market, * FROM decode_eu_ads
