-- uses: clean_listings
SELECT
    year(firstSeen)::INTEGER AS PostingYear, month(firstSeen)::INTEGER AS PostingMonth, count(*) AS NumberOfAds,
    year(firstSeen) || '-' || month(firstSeen) AS Month
FROM clean_listings
WHERE firstSeen BETWEEN DATE '2018-06-01' AND DATE '2020-06-30'
GROUP BY ALL
