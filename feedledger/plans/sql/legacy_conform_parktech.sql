-- Legacy ParkTech rows as legacy canonical transactions (every column but
-- _cleansed_at): deduplicated as the current feed; a missing charge is 0.
WITH sites AS (
    SELECT canonical_site_id, site_name, city, parktech_id,
           CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity
    FROM site_map WHERE parktech_id IS NOT NULL
),
timed AS (
    SELECT t.*,
        CASE WHEN regexp_full_match(entry_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(entry_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS entry_ts
    FROM parktech_payments_v1 t
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY entry_ts ASC NULLS LAST, _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST,
                 site_id ASC NULLS LAST, site_name ASC NULLS LAST, entry_timestamp ASC NULLS LAST,
                 exit_timestamp ASC NULLS LAST, duration_minutes ASC NULLS LAST, vehicle_type ASC NULLS LAST,
                 payment_method ASC NULLS LAST, card_scheme ASC NULLS LAST, charge_amount ASC NULLS LAST,
                 discount_code ASC NULLS LAST, product_id ASC NULLS LAST, psp ASC NULLS LAST,
                 acquirer ASC NULLS LAST, psp_reference ASC NULLS LAST) AS rn
    FROM timed
)
SELECT k.transaction_id, s.canonical_site_id, s.site_name, s.city, s.capacity,
    k.entry_ts AS entry_timestamp,
    CASE WHEN regexp_full_match(k.exit_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
         THEN try_strptime(k.exit_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS exit_timestamp,
    CASE WHEN regexp_full_match(trim(k.duration_minutes), '[+-]?\d+')
         THEN TRY_CAST(trim(k.duration_minutes) AS INTEGER) END AS duration_minutes,
    k.vehicle_type,
    CASE WHEN k.payment_method = 'UNKNOWN' THEN NULL ELSE upper(trim(k.payment_method)) END AS payment_method,
    k.card_scheme,
    COALESCE(TRY_CAST(k.charge_amount AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2))) AS charge_amount,
    k.discount_code, k.product_id, k.psp, k.acquirer, k.psp_reference, 'PARKTECH' AS provider,
    k._ingested_at, k._source_file
FROM ranked k
LEFT JOIN sites s ON s.parktech_id = k.site_id
WHERE k.transaction_id IS NULL OR k.rn = 1
