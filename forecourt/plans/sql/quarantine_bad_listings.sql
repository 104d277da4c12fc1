-- uses: listing_cells
SELECT raw.vin, raw.firstSeen, raw.lastSeen, raw.askPrice, raw.dealerId, reasons
FROM (
    SELECT raw, concat_ws(',',
        CASE WHEN vin IS NULL THEN 'no_vin' END,
        CASE WHEN firstSeen IS NULL THEN 'no_first_seen' END,
        CASE WHEN len([c FOR c IN cells IF NOT c.filled AND regexp_matches(c.text, '\S')]) > 0
            THEN 'unreadable_value' END,
        CASE WHEN lastSeen < firstSeen THEN 'dates_reversed' END,
        CASE WHEN askPrice <= 0 OR askPrice >= 500000 THEN 'price_range' END,
        CASE WHEN mileage = 0 AND NOT isNew THEN 'zero_mileage' END
    ) AS reasons
    FROM listing_cells
)
WHERE reasons <> ''
