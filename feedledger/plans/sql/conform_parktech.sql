-- ParkTech feed rows as canonical transactions (every column but the run time
-- _cleansed_at): one row per id, the earliest entry winning (NULL or
-- unparseable entries last, then load time, file and every other column as
-- text), all rows without an id kept.  An unknown gross voids all money.
WITH sites AS (
    SELECT canonical_site_id, site_name, city, site_type, payment_type, parktech_id,
           CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity
    FROM site_map WHERE parktech_id IS NOT NULL
),
timed AS (
    SELECT t.*,
        CASE WHEN regexp_full_match(entry_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(entry_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS entry_ts
    FROM parktech_payments t
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY entry_ts ASC NULLS LAST, _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST,
                 site_id ASC NULLS LAST, site_name ASC NULLS LAST, vrm ASC NULLS LAST,
                 entry_timestamp ASC NULLS LAST, exit_timestamp ASC NULLS LAST, transaction_time ASC NULLS LAST,
                 duration_minutes ASC NULLS LAST, payment_method ASC NULLS LAST, card_scheme ASC NULLS LAST,
                 gross_charge ASC NULLS LAST, discount_code ASC NULLS LAST, product_id ASC NULLS LAST,
                 discount_amount ASC NULLS LAST, discounted_charge ASC NULLS LAST, vat_rate ASC NULLS LAST,
                 vat_amount ASC NULLS LAST, amount_paid ASC NULLS LAST, psp ASC NULLS LAST,
                 acquirer ASC NULLS LAST, psp_reference ASC NULLS LAST) AS rn
    FROM timed
),
kept AS (
    SELECT *,
        CASE WHEN regexp_full_match(exit_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(exit_timestamp, '%Y-%m-%dT%H:%M:%SZ') END AS exit_ts,
        CASE WHEN regexp_full_match(transaction_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%SZ') END AS paid_ts,
        CAST(TRY_CAST(gross_charge AS DECIMAL(12,2)) * 100 AS BIGINT) AS gross_c,
        CAST(TRY_CAST(discount_amount AS DECIMAL(12,2)) * 100 AS BIGINT) AS discount_c,
        CAST(TRY_CAST(amount_paid AS DECIMAL(12,2)) * 100 AS BIGINT) AS paid_c
    FROM ranked
    WHERE transaction_id IS NULL OR rn = 1
)
SELECT
    k.transaction_id, s.canonical_site_id, s.site_name, s.city, s.capacity, s.site_type, s.payment_type,
    k.vrm, CAST(NULL AS VARCHAR) AS ticket_number,
    k.entry_ts AS entry_timestamp, k.exit_ts AS exit_timestamp, k.paid_ts AS transaction_time,
    CASE WHEN regexp_full_match(trim(k.duration_minutes), '[+-]?\d+')
         THEN TRY_CAST(trim(k.duration_minutes) AS INTEGER) END AS duration_minutes,
    CAST(NULL AS INTEGER) AS paid_duration_minutes,
    CASE WHEN k.payment_method = 'UNKNOWN' THEN NULL ELSE upper(trim(k.payment_method)) END AS payment_method,
    k.card_scheme,
    CASE WHEN k.gross_c IS NOT NULL THEN TRY_CAST(k.gross_charge AS DECIMAL(12,2)) END AS gross_charge,
    k.discount_code, k.product_id,
    CASE WHEN k.gross_c IS NOT NULL THEN TRY_CAST(k.discount_amount AS DECIMAL(12,2)) END AS discount_amount,
    CASE WHEN k.gross_c IS NOT NULL THEN TRY_CAST(k.discounted_charge AS DECIMAL(12,2)) END AS discounted_gross,
    CASE WHEN k.gross_c IS NOT NULL THEN TRY_CAST(k.vat_rate AS DECIMAL(5,4)) END AS vat_rate,
    CASE WHEN k.gross_c IS NOT NULL THEN TRY_CAST(k.vat_amount AS DECIMAL(12,2)) END AS vat_amount,
    CASE WHEN k.gross_c IS NOT NULL THEN CAST(CAST(sign(k.gross_c) * ((2 * abs(10 * k.gross_c) + 12) // 24)
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS net_charge,
    CASE WHEN k.gross_c IS NOT NULL THEN CAST(CAST(sign(k.discount_c) * ((2 * abs(10 * k.discount_c) + 12) // 24)
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS net_discount_amount,
    CASE WHEN k.gross_c IS NOT NULL THEN CAST(CAST(sign(k.paid_c) * ((2 * abs(10 * k.paid_c) + 12) // 24)
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS net_amount_paid,
    CASE WHEN k.gross_c IS NOT NULL THEN TRY_CAST(k.amount_paid AS DECIMAL(12,2)) END AS amount_paid,
    k.psp, k.acquirer, k.psp_reference, 'PARKTECH' AS provider, k._ingested_at, k._source_file
FROM kept k
LEFT JOIN sites s ON s.parktech_id = k.site_id
