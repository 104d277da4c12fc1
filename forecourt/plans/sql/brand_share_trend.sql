-- uses: clean_listings
WITH months AS (
    SELECT brandName, date_trunc('month', firstSeen)::DATE AS MonthStart, count(*) AS NumberOfAds
    FROM clean_listings
    WHERE brandName IS NOT NULL AND firstSeen IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    NumberOfAds / sum(NumberOfAds) OVER (PARTITION BY MonthStart) AS share,
    rank() OVER (PARTITION BY MonthStart ORDER BY NumberOfAds DESC)::INTEGER AS place,
    (SELECT sum(o.NumberOfAds) FROM months AS o
     WHERE o.brandName = m.brandName AND date_diff('month', o.MonthStart, m.MonthStart) BETWEEN 0 AND 2
    )::BIGINT AS AdsLast3Months,
    (SELECT coalesce(sum(o.NumberOfAds), 0) FROM months AS o
     WHERE o.brandName = m.brandName AND date_diff('month', o.MonthStart, m.MonthStart) = 12
    )::BIGINT AS AdsYearBefore
FROM months AS m
