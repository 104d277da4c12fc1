-- uses: clean_listings
SELECT
    vin, firstSeen, lastSeen, lag(askPrice) OVER listing AS OldPrice, askPrice AS NewPrice,
    (lastSeen - lag(lastSeen) OVER listing)::INTEGER AS DaysBetween, (NewPrice / OldPrice - 1) * 100 AS ChangePct
FROM clean_listings
WHERE vin IS NOT NULL AND firstSeen IS NOT NULL AND lastSeen IS NOT NULL AND askPrice > 0 AND askPrice < 500000
WINDOW listing AS (PARTITION BY vin, firstSeen ORDER BY lastSeen, askPrice DESC)
QUALIFY OldPrice <> NewPrice
