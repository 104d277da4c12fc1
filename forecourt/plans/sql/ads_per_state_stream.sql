-- uses: state_window_counts
SELECT * FROM state_window_counts ORDER BY NumOfAds DESC, window_start, state NULLS LAST LIMIT 10
