-- uses: converted_listings
WITH bands AS (
    SELECT
        delivered,
        unnest(['askPrice', 'msrp', 'mileage', 'age', 'isNew', 'brandName']) AS Measure,
        unnest(
            [if(x < 1, 'below 1', 'from 2^' || floor(log2(x))::INTEGER) FOR x IN [askPrice, msrp, mileage]]
            || [(year(firstSeen) - vf_ModelYear)::VARCHAR, isNew::VARCHAR, lower(trim(brandName, blanks))]
        ) AS label
    FROM converted_listings, syntax
), changes AS (
    SELECT
        Measure,
        coalesce(label, 'missing') AS Band,
        count(*) FILTER (delivered) / (SELECT nullif(count(*), 0) FROM listing_updates)
            - count(*) FILTER (NOT delivered) / (SELECT nullif(count(*), 0) FROM dealer_listings) AS ShareChange
    FROM bands
    GROUP BY Measure, Band
)
SELECT Measure, sum(abs(ShareChange)) OVER (PARTITION BY Measure) / 2 AS Drift, Band, ShareChange
FROM changes
QUALIFY row_number() OVER (PARTITION BY Measure ORDER BY abs(ShareChange) DESC, Band) = 1
