-- uses: checked_us_ads
SELECT *, NumOfAds / sum(NumOfAds) OVER (PARTITION BY manufacturer) AS share
FROM (
    SELECT manufacturer, CASE
        WHEN coalesce(VIN, '') = '' THEN 'missing'
        WHEN length(VIN) <> 17 THEN 'length'
        WHEN regexp_matches(VIN, '[^0-9A-Za-z]|[IOQioq]') THEN 'character'
        WHEN NOT is_vin_valid THEN 'check_digit'
        ELSE 'valid'
    END AS verdict, count(*) AS NumOfAds
    FROM checked_us_ads
    GROUP BY ALL
)
