-- uses: vin_check_stream, avg_mileage_stream, excellent_condition_stream, ads_per_state_stream
SELECT 'vin_check' AS topic, VIN AS item, NULL::TIMESTAMP AS window_start, is_vin_valid::DOUBLE AS value
FROM vin_check_stream
UNION ALL SELECT 'avg_mileage', year, NULL, AvgMileage FROM avg_mileage_stream
UNION ALL SELECT 'exc_condition', manufacturer, NULL, NumOfCars FROM excellent_condition_stream
UNION ALL SELECT 'ads_per_state', state, window_start, NumOfAds FROM ads_per_state_stream
