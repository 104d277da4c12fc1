-- uses: checked_us_ads
WITH marked AS (
    SELECT
        more.region AS region, timestamp,
        timestamp > lag(timestamp) OVER (PARTITION BY more.region ORDER BY timestamp) + INTERVAL 60 SECOND AS breaks
    FROM checked_us_ads
    WHERE more.region <> ''
)
SELECT region, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS NumOfAds
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY region ORDER BY timestamp) AS burst FROM marked)
GROUP BY region, burst
HAVING count(*) >= 5
