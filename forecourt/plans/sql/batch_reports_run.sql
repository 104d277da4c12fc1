-- uses: time_to_sell, msrp_discount, vehicle_history, depreciation_phases, mileage_by_model_year
-- uses: publish_monthly_ads, top_brand_count_match, seats_vs_births
SELECT 'time_to_sell' AS report, concat(PostingYear) AS item, AvgSellTimeDays AS value FROM time_to_sell
UNION ALL SELECT 'msrp_discount', 'all', AvgPriceDiffPct FROM msrp_discount
UNION ALL SELECT 'relisting_counts', concat(vin), count FROM relisting_counts
UNION ALL SELECT 'vehicle_history', concat(firstSeen), mileage FROM vehicle_history
UNION ALL SELECT 'publish_price_decline', concat(modelName, '|', brandName, '|', vf_ModelYear), AvgPrice
    FROM publish_price_decline
UNION ALL SELECT 'model_age_curve', concat(id), PriceDiff FROM model_age_curve
UNION ALL SELECT 'depreciation_phases', 'early', AvgDeclineEarly FROM depreciation_phases
UNION ALL SELECT 'depreciation_phases', 'late', AvgDeclineLate FROM depreciation_phases
UNION ALL SELECT 'mileage_by_model_year', concat(vf_ModelYear), AvgMileage FROM mileage_by_model_year
UNION ALL SELECT 'publish_monthly_ads', Month, NumberOfAds FROM publish_monthly_ads
UNION ALL SELECT 'top_brand_count_match', concat(PostingYear, '|', brandName), NumberOfAds FROM top_brand_count_match
UNION ALL SELECT 'seats_vs_births', concat(PostingYear), AvgNumOfSeats FROM seats_vs_births
