-- uses: dedupe_listings
SELECT year(firstSeen)::INTEGER AS PostingYear, round(avg(lastSeen - firstSeen)) AS AvgSellTimeDays
FROM dedupe_listings
WHERE year(firstSeen) BETWEEN 2018 AND 2020
GROUP BY ALL
