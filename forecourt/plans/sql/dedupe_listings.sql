-- uses: listings_per_delivery
SELECT * EXCLUDE (delivered) FROM listings_per_delivery WHERE NOT delivered
