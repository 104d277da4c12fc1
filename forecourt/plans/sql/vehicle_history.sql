-- uses: relisting_counts
SELECT *
FROM usable_listings
WHERE vin = (SELECT vin FROM relisting_counts WHERE vin IS NOT NULL ORDER BY count DESC, vin LIMIT 1)
