-- uses: decode_us_ads
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, state, count(*) AS NumOfAds
FROM (
    SELECT state, time_bucket(INTERVAL 30 SECOND, timestamp) - to_seconds(unnest([0, 30])) AS window_start
    FROM decode_us_ads
)
GROUP BY ALL
