-- uses: publish_price_decline
SELECT *, row_number() OVER (ORDER BY vf_ModelYear DESC, brandName NULLS LAST) - 1 AS id
FROM publish_price_decline
WHERE modelName = 'Corolla'
