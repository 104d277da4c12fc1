-- uses: clean_listings
SELECT *
FROM clean_listings
QUALIFY row_number() OVER (
    PARTITION BY vin
    ORDER BY firstSeen DESC, lastSeen DESC, msrp, askPrice, mileage, isNew, brandName, modelName, vf_ModelYear,
        vf_Seats, dealerId
) = 1
