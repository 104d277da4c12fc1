-- uses: clean_listings
SELECT * FROM clean_listings WHERE isNew IS TRUE OR coalesce(mileage, 0) <> 0
