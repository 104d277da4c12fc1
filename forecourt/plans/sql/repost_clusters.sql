-- uses: latest_us_ads
WITH RECURSIVE marks AS (
    SELECT id, 'photo ' || more.image_url AS mark FROM latest_us_ads WHERE more.image_url <> ''
    UNION ALL
    SELECT id, 'vin ' || upper(VIN) FROM latest_us_ads WHERE is_vin_valid AND upper(VIN) <> repeat(upper(VIN[1]), 17)
), links AS (
    SELECT DISTINCT x.id AS a, y.id AS b FROM marks AS x JOIN marks AS y USING (mark)
), reached (id, other) AS (
    SELECT id, id FROM latest_us_ads
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
