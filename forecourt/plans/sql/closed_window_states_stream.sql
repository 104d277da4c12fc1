-- uses: state_window_counts
SELECT
    window_start, window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY NumOfAds DESC, state NULLS LAST)::INTEGER AS place,
    state, NumOfAds
FROM state_window_counts
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(timestamp) FROM decode_us_ads)
QUALIFY place <= 10
