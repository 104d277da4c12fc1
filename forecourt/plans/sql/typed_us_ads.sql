-- uses: parsed_messages, us_ad_feed
-- The ads on the topic, which have a msg_offset, and those of the export, which have a line_id.
SELECT
    msg_offset, line_id, timestamp,
    TRY_CAST(regexp_extract(ad ->> 'id', whole_form, 1) AS BIGINT) AS id,
    ad ->> 'url' AS url,
    TRY_CAST(regexp_extract(ad ->> 'price', decimal_form, 1) AS DOUBLE) AS price,
    ad ->> 'year' AS year, ad ->> 'manufacturer' AS manufacturer, ad ->> 'model' AS model,
    ad ->> 'condition' AS condition, ad ->> 'fuel' AS fuel,
    TRY_CAST(regexp_extract(ad ->> 'odometer', decimal_form, 1) AS DOUBLE) AS odometer,
    ad ->> 'title_status' AS title_status, ad ->> 'transmission' AS transmission, ad ->> 'VIN' AS VIN,
    ad ->> 'drive' AS drive, ad ->> 'size' AS size, ad ->> 'type' AS type, ad ->> 'state' AS state,
    TRY_CAST(regexp_extract(ad ->> 'posting_date', day_form, 1) AS DATE) AS posting_date,
    {
        'year': TRY_CAST(trunc(TRY_CAST(regexp_extract(ad ->> 'year', decimal_form, 1) AS DOUBLE)) AS INTEGER),
        'brand': nullif(lower(trim(ad ->> 'manufacturer', blanks)), ''),
        'model': nullif(lower(trim(ad ->> 'model', blanks)), ''),
        'state': lower(trim(ad ->> 'state', blanks)),
        'region': ad ->> 'region',
        'image_url': ad ->> 'image_url',
        'lat': TRY_CAST(regexp_extract(ad ->> 'lat', decimal_form, 1) AS DOUBLE),
        'long': TRY_CAST(regexp_extract(ad ->> 'long', decimal_form, 1) AS DOUBLE)
    } AS more
FROM (
    SELECT msg_offset, timestamp, ad FROM parsed_messages WHERE market = 'us'
    UNION ALL BY NAME
    SELECT line_id, value::JSON AS ad FROM us_ad_feed
), syntax
