-- uses: syntax
SELECT
    delivered,
    {'vin': r.vin, 'firstSeen': r.firstSeen, 'lastSeen': r.lastSeen, 'msrp': r.msrp, 'askPrice': r.askPrice,
     'mileage': r.mileage, 'isNew': r.isNew, 'brandName': r.brandName, 'modelName': r.modelName,
     'vf_ModelYear': r.vf_ModelYear, 'vf_Seats': r.vf_Seats, 'dealerId': r.dealerId} AS raw,
    nullif(r.vin, '') AS vin,
    TRY_CAST(regexp_extract(r.firstSeen, day_form, 1) AS DATE) AS firstSeen,
    TRY_CAST(regexp_extract(r.lastSeen, day_form, 1) AS DATE) AS lastSeen,
    TRY_CAST(regexp_extract(r.msrp, decimal_form, 1) AS DOUBLE) AS msrp,
    TRY_CAST(regexp_extract(r.askPrice, decimal_form, 1) AS DOUBLE) AS askPrice,
    TRY_CAST(regexp_extract(r.mileage, decimal_form, 1) AS DOUBLE) AS mileage,
    CASE
        WHEN lower(trim(r.isNew, blanks)) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(r.isNew, blanks)) IN ('false', 'f', 'no', 'n', '0') THEN false
    END AS isNew,
    nullif(r.brandName, '') AS brandName,
    nullif(r.modelName, '') AS modelName,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(r.vf_ModelYear, decimal_form, 1) AS DOUBLE)) AS INTEGER) AS vf_ModelYear,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(r.vf_Seats, decimal_form, 1) AS DOUBLE)) AS INTEGER) AS vf_Seats,
    nullif(r.dealerId, '') AS dealerId
FROM (
    SELECT false AS delivered, * FROM dealer_listings
    UNION ALL BY NAME
    SELECT true AS delivered, * FROM listing_updates
) AS r, syntax
