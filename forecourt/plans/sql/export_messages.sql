-- uses: syntax
WITH lines AS (
    SELECT 'us' AS market, line_id, line,
        'id,url,region,region_url,price,year,manufacturer,model,condition,cylinders,fuel,odometer,title_status,'
        || 'transmission,VIN,drive,size,type,paint_color,image_url,description,county,state,lat,long,posting_date'
        AS header
    FROM us_ad_lines
    UNION ALL
    SELECT 'eu', line_id, line,
        'maker,model,mileage,manufacture_year,engine_displacement,engine_power,body_type,color_slug,stk_year,'
        || 'transmission,door_count,seat_count,fuel_type,date_created,date_last_seen,price_eur'
    FROM eu_ad_lines
), records AS (
    SELECT market, line_id, string_split(header, ',') AS names, [
        CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field
        END
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE line <> header
)
SELECT
    market, line_id, fields[1] AS key,
    to_json(map(names, [trim(field, blanks) FOR field IN list_resize(fields, len(names))]))::VARCHAR AS value
FROM records, syntax
WHERE len(fields) >= len(names)
