-- uses: converted_listings
SELECT * EXCLUDE (delivered, raw) FROM converted_listings WHERE NOT delivered
