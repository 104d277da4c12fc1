-- uses: dedupe_listings
SELECT
    brandName, day, count(*) AS Active, count(*) FILTER (firstSeen = day) AS Started,
    count(*) FILTER (lastSeen = day) AS Ended
FROM dedupe_listings
JOIN (SELECT unnest(generate_series(DATE '2018-06-01', DATE '2020-06-30', INTERVAL 1 DAY))::DATE AS day)
    ON day BETWEEN firstSeen AND lastSeen
GROUP BY ALL
