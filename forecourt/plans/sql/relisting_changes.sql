-- uses: dedupe_listings
SELECT
    l.vin, l.firstSeen, l.dealerId, p.firstSeen AS PrevFirstSeen, p.dealerId AS PrevDealerId,
    (l.firstSeen - p.lastSeen)::INTEGER AS GapDays, l.askPrice - p.askPrice AS PriceChange,
    l.mileage - p.mileage AS MileageChange
FROM dedupe_listings AS l ASOF JOIN dedupe_listings AS p ON l.vin = p.vin AND l.firstSeen > p.firstSeen
