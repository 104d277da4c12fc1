-- uses: dedupe_listings
SELECT *, Stock * day(last_day(MonthStart)) / nullif(Sold, 0) AS DaysOfSupply
FROM (
    SELECT
        brandName, modelName, MonthStart, count(*) FILTER (lastSeen <= last_day(MonthStart)) AS Sold,
        count(*) FILTER (lastSeen > last_day(MonthStart)) AS Stock
    FROM dedupe_listings
    JOIN (SELECT unnest(generate_series(DATE '2018-06-01', DATE '2020-06-30', INTERVAL 1 MONTH))::DATE AS MonthStart)
        ON firstSeen <= last_day(MonthStart) AND lastSeen >= MonthStart
    WHERE brandName IS NOT NULL AND modelName IS NOT NULL AND firstSeen <= lastSeen
    GROUP BY ALL
)
