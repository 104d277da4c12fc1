-- uses: typed_eu_ads
SELECT * EXCLUDE (brand, price) FROM typed_eu_ads
