-- uses: converted_listings
SELECT * EXCLUDE (raw)
FROM converted_listings
QUALIFY row_number() OVER (
    PARTITION BY delivered, vin, firstSeen
    ORDER BY lastSeen DESC, msrp, askPrice, mileage, isNew, brandName, modelName, vf_ModelYear, vf_Seats, dealerId
) = 1
