-- uses: checked_us_ads
SELECT msg_offset, VIN, is_vin_valid FROM checked_us_ads
