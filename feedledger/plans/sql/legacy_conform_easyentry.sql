-- Legacy EasyEntry rows as legacy canonical transactions (every column but
-- _cleansed_at); the pound charge keeps its sign.
WITH sites AS (
    SELECT canonical_site_id, site_name, city, easyentry_uuid,
           CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity
    FROM site_map WHERE easyentry_uuid IS NOT NULL
),
parsed AS (
    SELECT e.*,
        CASE WHEN regexp_full_match(entry_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(entry_time, '%Y-%m-%dT%H:%M:%SZ') END AS entry_ts,
        CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(exit_time, '%Y-%m-%dT%H:%M:%SZ') END AS exit_ts,
        CASE WHEN regexp_full_match(trim(duration_mins), '[+-]?\d+') THEN TRY_CAST(trim(duration_mins) AS INTEGER) END AS dur
    FROM easyentry_payments_v1 e
)
SELECT p.id AS transaction_id, s.canonical_site_id, s.site_name, s.city, s.capacity,
    p.entry_ts AS entry_timestamp, p.exit_ts AS exit_timestamp,
    CASE WHEN p.dur < 0 THEN -p.dur WHEN p.dur > 0 THEN p.dur
         WHEN p.entry_ts IS NOT NULL AND p.exit_ts IS NOT NULL
         THEN CAST((epoch_ms(p.exit_ts) - epoch_ms(p.entry_ts)) // 60000 AS INTEGER) END AS duration_minutes,
    p.vehicle_class AS vehicle_type, upper(trim(p.payment_method)) AS payment_method, p.card_scheme,
    CAST(CASE WHEN starts_with(trim(p.charge), '-') THEN -1 ELSE 1 END
         * TRY_CAST(regexp_replace(p.charge, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS charge_amount,
    p.discount_code, p.product_id, p.psp, p.acquirer, p.psp_reference, 'EASYENTRY' AS provider,
    p._ingested_at, p._source_file
FROM parsed p
LEFT JOIN sites s ON s.easyentry_uuid = p.site_uuid
