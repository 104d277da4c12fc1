-- What raw text must look like to count as a number or a day; the value is in the first group.
SELECT
    '^' || padding || '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)' || padding || '$' AS decimal_form,
    '^' || padding || '([+-]?[0-9]+)' || padding || '$' AS whole_form,
    '^' || padding || '([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|' || padding || '$)' AS day_form,
    ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) AS blanks
FROM (SELECT '[\s\v\xA0]*' AS padding)
