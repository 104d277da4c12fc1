-- uses: dedupe_listings
SELECT
    a.vin, a.firstSeen AS FirstSeenA, b.firstSeen AS FirstSeenB, a.dealerId AS DealerA, b.dealerId AS DealerB,
    (least(a.lastSeen, b.lastSeen) - b.firstSeen + 1)::INTEGER AS SharedDays, b.askPrice - a.askPrice AS PriceGap
FROM dedupe_listings AS a JOIN dedupe_listings AS b ON a.vin = b.vin
WHERE a.dealerId <> b.dealerId AND a.firstSeen < b.firstSeen AND b.firstSeen <= a.lastSeen AND b.firstSeen <= b.lastSeen
