-- uses: clean_listings
WITH stock AS (
    SELECT *, count(*) OVER (PARTITION BY dealerId) AS size
    FROM (SELECT DISTINCT dealerId, vin FROM clean_listings WHERE vin IS NOT NULL)
)
SELECT a.dealerId AS DealerA, b.dealerId AS DealerB, count(*) / (a.size + b.size - count(*)) AS overlap
FROM stock AS a JOIN stock AS b ON a.vin = b.vin AND a.dealerId < b.dealerId
GROUP BY a.dealerId, b.dealerId, a.size, b.size
HAVING overlap >= 0.1
