-- uses: latest_us_ads
SELECT *
FROM (
    SELECT
        id, VIN, more.year AS year, 'ABCDEFGHJKLMNPRSTVWXY123456789'[1 + (more.year - 1980) % 30] AS expected_code,
        upper(VIN[10]) AS found_code
    FROM latest_us_ads
    WHERE is_vin_valid AND more.year >= 1980
)
WHERE expected_code <> found_code
