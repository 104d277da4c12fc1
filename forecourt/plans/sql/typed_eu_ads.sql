-- uses: syntax, parsed_messages
SELECT
    msg_offset, ad ->> 'mileage' AS mileage, ad ->> 'manufacture_year' AS manufacture_year, timestamp,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(mileage, decimal_form, 1) AS DOUBLE)) AS INTEGER) AS odometer,
    TRY_CAST(trunc(TRY_CAST(regexp_extract(manufacture_year, decimal_form, 1) AS DOUBLE)) AS INTEGER) AS year,
    nullif(lower(trim(ad ->> 'maker', blanks)), '') AS brand,
    TRY_CAST(regexp_extract(ad ->> 'price_eur', decimal_form, 1) AS DOUBLE) AS price
FROM parsed_messages, syntax
WHERE market = 'eu'
