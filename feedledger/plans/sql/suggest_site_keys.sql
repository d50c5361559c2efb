-- The site nearest by name for feed rows whose site key matches no site.
WITH feed AS (
    SELECT 'PARKTECH' AS provider, site_id AS site_key, site_name AS feed_site_name FROM parktech_payments
      WHERE site_id NOT IN (SELECT parktech_id FROM site_map WHERE parktech_id IS NOT NULL)
    UNION ALL
    SELECT 'VENDPARK', car_park_slug, car_park_name FROM vendpark_payments
      WHERE car_park_slug NOT IN (SELECT vendpark_slug FROM site_map WHERE vendpark_slug IS NOT NULL)
    UNION ALL
    SELECT 'EASYENTRY', site_uuid, site_name FROM easyentry_payments
      WHERE site_uuid NOT IN (SELECT easyentry_uuid FROM site_map WHERE easyentry_uuid IS NOT NULL)
),
names AS (SELECT provider, site_key, feed_site_name, count(*) AS feed_rows FROM feed GROUP BY ALL),
compared AS (
    SELECT n.*, s.canonical_site_id,
        levenshtein(trim(regexp_replace(lower(n.feed_site_name), '\s+', ' ', 'g')),
                    trim(regexp_replace(lower(s.site_name), '\s+', ' ', 'g'))) AS distance
    FROM names n CROSS JOIN site_map s
)
SELECT provider, site_key, feed_site_name, feed_rows,
    CASE WHEN feed_site_name IS NOT NULL THEN canonical_site_id END AS suggested_site_id, CAST(distance AS INTEGER) AS distance
FROM compared
QUALIFY row_number() OVER (PARTITION BY provider, site_key, feed_site_name ORDER BY distance, canonical_site_id) = 1
