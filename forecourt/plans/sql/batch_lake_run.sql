-- uses: publish_price_decline, publish_monthly_ads
SELECT 'clean_listings' AS table_name, count(*) AS row_count, count(*) AS source_rows FROM clean_listings
UNION ALL SELECT 'price_decline', count(*), coalesce(sum(TotalCars), 0)::BIGINT FROM publish_price_decline
UNION ALL SELECT 'num_of_ads', count(*), coalesce(sum(NumberOfAds), 0)::BIGINT FROM publish_monthly_ads
