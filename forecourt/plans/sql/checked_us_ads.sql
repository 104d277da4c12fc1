-- uses: typed_us_ads
SELECT * EXCLUDE (line_id), CASE
    WHEN VIN SIMILAR TO '[0-9A-HJ-NPR-Za-hj-npr-z]{17}' THEN VIN[9] = '0123456789X'[1 + list_dot_product(
        string_split(translate(upper(VIN), 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789'), '')::INTEGER[],
        [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
    )::INTEGER % 11]
    ELSE false
END AS is_vin_valid
FROM typed_us_ads
WHERE msg_offset IS NOT NULL
