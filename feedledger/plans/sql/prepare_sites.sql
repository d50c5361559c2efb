-- The site map typed: integer capacity and hours (after trimming spaces),
-- other text unchanged.
SELECT canonical_site_id, site_name, city,
    CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity,
    site_type, payment_type,
    CASE WHEN regexp_full_match(trim(open_hour), '[+-]?\d+') THEN CAST(trim(open_hour) AS INTEGER) END AS open_hour,
    CASE WHEN regexp_full_match(trim(close_hour), '[+-]?\d+') THEN CAST(trim(close_hour) AS INTEGER) END AS close_hour,
    ticket_prefix, parktech_id, vendpark_slug, easyentry_uuid
FROM site_map
