-- uses: typed_us_ads
SELECT * EXCLUDE (line_id, timestamp, more), timestamp FROM typed_us_ads WHERE msg_offset IS NOT NULL
