-- uses: dedupe_listings
WITH taken AS (
    SELECT brandName, (lastSeen - firstSeen)::INTEGER AS days, lastSeen < max(lastSeen) OVER () AS is_sold
    FROM dedupe_listings
    WHERE brandName IS NOT NULL AND firstSeen <= lastSeen
), sales AS (
    SELECT brandName, days, count(*) AS Sold FROM taken WHERE is_sold GROUP BY ALL
), risks AS (
    SELECT s.brandName, s.days, count(*) AS AtRisk, s.Sold
    FROM sales AS s JOIN taken AS t ON t.brandName = s.brandName AND t.days >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - Sold / AtRisk) OVER (PARTITION BY brandName ORDER BY days) AS UnsoldShare FROM risks
