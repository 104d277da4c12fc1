-- uses: dedupe_listings
SELECT * FROM dedupe_listings WHERE msrp > 0 AND (isNew OR mileage <> 0)
