-- uses: clean_listings, listing_columns
WITH cells AS (
    SELECT column_name, field
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM clean_listings)
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    position,
    CASE
        WHEN bool_and(field SIMILAR TO '[+-]?[0-9]+') AND count(TRY_CAST(field AS INTEGER)) = count(field) THEN 'int'
        WHEN bool_and(field SIMILAR TO '[+-]?[0-9]+') AND count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint'
        WHEN bool_and(field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'double'
        WHEN bool_and(field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date'
        WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(field) AS filled_rows,
    count(cells.column_name) AS total_rows
FROM listing_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, position
