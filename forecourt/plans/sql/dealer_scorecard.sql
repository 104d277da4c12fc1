-- uses: dedupe_listings
SELECT
    dealerId, count(*) AS Listings, count(DISTINCT vin) AS Vehicles, avg(lastSeen - firstSeen) AS AvgSellDays,
    median(lastSeen - firstSeen) AS MedianSellDays,
    avg((1 - askPrice / msrp) * 100) FILTER (askPrice > 0 AND msrp > 0) AS AvgPriceDiffPct
FROM dedupe_listings
GROUP BY dealerId
