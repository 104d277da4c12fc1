-- uses: checked_us_ads
WITH taken AS (
    SELECT msg_offset, epoch_us(timestamp) AS sent, upper(VIN) AS vehicle, more.state AS place
    FROM checked_us_ads
    WHERE state <> '' AND is_vin_valid AND upper(VIN) <> repeat(upper(VIN[1]), 17)
)
SELECT
    a.msg_offset AS offset_a, b.msg_offset AS offset_b, vehicle AS VIN, a.place AS state_a, b.place AS state_b,
    abs(a.sent - b.sent) / 1e6 AS seconds_apart
FROM taken AS a JOIN taken AS b USING (vehicle)
WHERE a.msg_offset < b.msg_offset AND a.place <> b.place AND seconds_apart <= 600
