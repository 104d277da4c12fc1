-- uses: latest_us_ads
SELECT * EXCLUDE (msg_offset, timestamp, more, is_vin_valid), msg_offset, timestamp FROM latest_us_ads
