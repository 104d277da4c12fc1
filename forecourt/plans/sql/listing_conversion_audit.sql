-- uses: listing_cells, listing_columns
WITH outcomes AS (
    SELECT name, text, filled, NOT filled AND regexp_matches(coalesce(text, ''), '[^\s\v\xA0]') AS failed, count(*) AS n
    FROM (SELECT unnest(cells, recursive := true) FROM listing_cells)
    GROUP BY ALL
)
SELECT
    column_name,
    sum(if(filled, n, 0))::BIGINT AS filled_rows,
    sum(if(failed, n, 0))::BIGINT AS failed_rows,
    sum(if(NOT filled AND NOT failed, n, 0))::BIGINT AS missing_rows,
    first(text ORDER BY n DESC, text) FILTER (failed) AS top_failed_text
FROM listing_columns LEFT JOIN outcomes ON name = column_name
GROUP BY column_name
