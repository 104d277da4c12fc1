-- uses: dedupe_vehicles
WITH seats AS (
    -- The mean in hundredths is rounded in whole numbers, where a half is exactly a half.
    SELECT year(firstSeen)::INTEGER AS PostingYear, round(100 * sum(vf_Seats) / count(*)) / 100 AS AvgNumOfSeats
    FROM dedupe_vehicles
    WHERE vf_Seats IS NOT NULL
    GROUP BY ALL
), births AS (
    SELECT
        TRY_CAST(trunc(TRY_CAST(regexp_extract(b.Year, decimal_form, 1) AS DOUBLE)) AS INTEGER) AS PostingYear,
        TRY_CAST(regexp_extract(b.NumOfChildren, decimal_form, 1) AS DOUBLE) AS NumOfChildren
    FROM yearly_births AS b, syntax
)
SELECT * FROM seats JOIN births USING (PostingYear) WHERE NumOfChildren IS NOT NULL
