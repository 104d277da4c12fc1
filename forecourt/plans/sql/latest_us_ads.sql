-- uses: checked_us_ads
SELECT *
FROM checked_us_ads
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, msg_offset DESC) = 1
