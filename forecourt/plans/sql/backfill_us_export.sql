-- uses: typed_us_ads
SELECT * EXCLUDE (msg_offset, timestamp, more) FROM typed_us_ads WHERE line_id IS NOT NULL
