-- uses: checked_us_ads
WITH spellings AS (
    SELECT more.brand AS brand, more.model AS text, count(*) AS NumOfAds
    FROM checked_us_ads
    WHERE more.brand IS NOT NULL AND more.model IS NOT NULL
    GROUP BY ALL
), catalogue AS (
    SELECT DISTINCT lower(trim(brandName, blanks)) AS brand, lower(trim(modelName, blanks)) AS name
    FROM dealer_listings, syntax
), forms AS (
    SELECT
        brand, text, unnest([left(text, n) FOR n IN range(length(text) + 1) IF text[n + 1] IN ('', ' ', ',')]) AS form
    FROM spellings
), recoded AS (
    -- DuckDB counts edits of bytes, so the name's characters are first mapped to single bytes, and all others to '~'.
    SELECT brand, text, name, [
        array_to_string([if(contains(name, c), chr(32 + instr(name, c)::INTEGER), '~')
                         FOR c IN regexp_extract_all(word, '(?s).')], '')
        FOR word IN [form, name]
    ] AS words
    FROM forms JOIN catalogue USING (brand)
    WHERE name <> ''
), best AS (
    SELECT brand, text, name, levenshtein(coalesce(words[1], ''), words[2])::INTEGER AS distance
    FROM recoded
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY brand, text ORDER BY distance, length(name) DESC, name) = 1
)
SELECT brand AS manufacturer, text AS model, NumOfAds, name AS matched_model, distance
FROM spellings LEFT JOIN best USING (brand, text)
