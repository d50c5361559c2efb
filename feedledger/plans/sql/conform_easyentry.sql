-- EasyEntry feed rows as canonical transactions (every column but the run
-- time _cleansed_at).  Pound text keeps its sign; money is worked in pence.
WITH sites AS (
    SELECT canonical_site_id, site_name, city, site_type, payment_type, easyentry_uuid,
           CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity
    FROM site_map WHERE easyentry_uuid IS NOT NULL
),
bands AS (
    SELECT canonical_site_id, price, min(max_minutes) AS minutes
    FROM (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands)
    GROUP BY canonical_site_id, price
),
parsed AS (
    SELECT e.*,
        CASE WHEN regexp_full_match(entry_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(entry_time, '%Y-%m-%dT%H:%M:%SZ') END AS entry_ts,
        CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(exit_time, '%Y-%m-%dT%H:%M:%SZ') END AS exit_ts,
        CASE WHEN regexp_full_match(transaction_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%SZ') END AS paid_ts,
        CASE WHEN regexp_full_match(trim(duration_mins), '[+-]?\d+') THEN TRY_CAST(trim(duration_mins) AS INTEGER) END AS dur,
        CAST(CASE WHEN starts_with(trim(full_price), '-') THEN -1 ELSE 1 END
             * TRY_CAST(regexp_replace(full_price, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) * 100 AS BIGINT) AS gross_c,
        CAST(CASE WHEN starts_with(trim(discounted_price), '-') THEN -1 ELSE 1 END
             * TRY_CAST(regexp_replace(discounted_price, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) * 100 AS BIGINT) AS disc_gross_c,
        CAST(CASE WHEN starts_with(trim(tax_amount), '-') THEN -1 ELSE 1 END
             * TRY_CAST(regexp_replace(tax_amount, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) * 100 AS BIGINT) AS vat_c,
        CAST(CASE WHEN starts_with(trim(charged), '-') THEN -1 ELSE 1 END
             * TRY_CAST(regexp_replace(charged, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) * 100 AS BIGINT) AS paid_c
    FROM easyentry_payments e
),
money AS (
    SELECT *, gross_c - disc_gross_c AS discount_c FROM parsed
)
SELECT
    p.id AS transaction_id, s.canonical_site_id, s.site_name, s.city, s.capacity, s.site_type, s.payment_type,
    CAST(NULL AS VARCHAR) AS vrm, p.ticket_number,
    p.entry_ts AS entry_timestamp, p.exit_ts AS exit_timestamp, p.paid_ts AS transaction_time,
    CASE WHEN p.dur < 0 THEN -p.dur WHEN p.dur > 0 THEN p.dur
         WHEN p.entry_ts IS NOT NULL AND p.exit_ts IS NOT NULL
         THEN CAST((epoch_ms(p.exit_ts) - epoch_ms(p.entry_ts)) // 60000 AS INTEGER) END AS duration_minutes,
    CASE WHEN s.site_type = 'barrierless' THEN b.minutes END AS paid_duration_minutes,
    upper(trim(p.payment_method)) AS payment_method, p.card_scheme,
    CAST(CAST(p.gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS gross_charge,
    p.discount_code, p.product_id,
    CAST(CAST(p.discount_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discount_amount,
    CAST(CAST(p.disc_gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discounted_gross,
    CAST(TRY_CAST(p.vat_pct AS DECIMAL(10,4)) / 100 AS DECIMAL(5,4)) AS vat_rate,
    CAST(CAST(p.vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS vat_amount,
    CAST(CAST(sign(p.gross_c) * ((2 * abs(10 * p.gross_c) + 12) // 24) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_charge,
    CAST(CAST(sign(p.discount_c) * ((2 * abs(10 * p.discount_c) + 12) // 24) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
        AS net_discount_amount,
    CAST(CAST(sign(p.disc_gross_c) * ((2 * abs(10 * p.disc_gross_c) + 12) // 24) AS DECIMAL(18,0)) * 0.01
        AS DECIMAL(12,2)) AS net_amount_paid,
    CAST(CAST(p.paid_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS amount_paid,
    p.psp, p.acquirer, p.psp_reference, 'EASYENTRY' AS provider, p._ingested_at, p._source_file
FROM money p
LEFT JOIN sites s ON s.easyentry_uuid = p.site_uuid
LEFT JOIN bands b ON b.canonical_site_id = s.canonical_site_id AND b.price = CAST(CAST(p.gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
