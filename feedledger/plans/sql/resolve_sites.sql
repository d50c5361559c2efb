-- Each provider's distinct site keys, their row counts and canonical site.
WITH keys AS (
    SELECT 'PARKTECH' AS provider, site_id AS site_key, count(*) AS feed_rows FROM parktech_payments GROUP BY site_id
    UNION ALL
    SELECT 'VENDPARK', car_park_slug, count(*) FROM vendpark_payments GROUP BY car_park_slug
    UNION ALL
    SELECT 'EASYENTRY', site_uuid, count(*) FROM easyentry_payments GROUP BY site_uuid
)
SELECT k.provider, k.site_key, s.canonical_site_id, k.feed_rows
FROM keys k
LEFT JOIN site_map s
  ON (k.provider = 'PARKTECH' AND s.parktech_id = k.site_key)
  OR (k.provider = 'VENDPARK' AND s.vendpark_slug = k.site_key)
  OR (k.provider = 'EASYENTRY' AND s.easyentry_uuid = k.site_key)
