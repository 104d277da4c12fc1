-- uses: latest_us_ads, backfill_us_export
SELECT id, t.price AS topic_price, e.price AS export_price, CASE
    WHEN t.id IS NULL THEN 'export_only'
    WHEN e.id IS NULL THEN 'topic_only'
    WHEN t.price IS NOT DISTINCT FROM e.price THEN 'same'
    ELSE 'repriced'
END AS status
FROM latest_us_ads AS t
FULL JOIN (
    SELECT * FROM backfill_us_export WHERE id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
) AS e USING (id)
