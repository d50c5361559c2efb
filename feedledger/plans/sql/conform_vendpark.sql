-- VendPark feed rows as canonical transactions (every column but the run time
-- _cleansed_at).  Money is worked in whole pence; h(n, d) below stands for n/d
-- rounded half away from zero: sign(n)*sign(d)*((2|n| + |d|) // (2|d|)).
WITH sites AS (
    SELECT canonical_site_id, site_name, city, site_type, payment_type, vendpark_slug,
           CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity
    FROM site_map WHERE vendpark_slug IS NOT NULL
),
parsed AS (
    SELECT v.*,
        CASE WHEN regexp_full_match(arrival, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(arrival, '%d/%m/%Y %H:%M') END AS entry_ts,
        CASE WHEN regexp_full_match(departure, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(departure, '%d/%m/%Y %H:%M') END AS exit_parsed,
        CASE WHEN regexp_full_match(transaction_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(transaction_time, '%d/%m/%Y %H:%M') END AS paid_ts,
        CASE WHEN regexp_full_match(trim(stay_minutes), '[+-]?\d+') THEN TRY_CAST(trim(stay_minutes) AS INTEGER) END AS stay,
        CAST(TRY_CAST(net_charge AS DECIMAL(12,2)) * 100 AS BIGINT) AS n,
        CAST(TRY_CAST(discounted_net AS DECIMAL(12,2)) * 100 AS BIGINT) AS d
    FROM vendpark_payments v
),
voided AS (
    SELECT *, CASE WHEN exit_parsed < entry_ts THEN NULL ELSE exit_parsed END AS exit_ts FROM parsed
),
gross AS (
    -- gross = h(12 n, 10)
    SELECT *, sign(n) * ((2 * abs(12 * n) + 10) // 20) AS gross_c FROM voided
),
disc AS (
    -- discount = h(gross (n - d), n), unknown when n is 0
    SELECT *, CASE WHEN n <> 0 THEN sign(gross_c * (n - d)) * sign(n)
                   * ((2 * abs(gross_c * (n - d)) + abs(n)) // (2 * abs(n))) END AS discount_c
    FROM gross
),
paid AS (
    SELECT *, gross_c - discount_c AS disc_gross_c FROM disc
),
vat AS (
    -- VAT inside an amount g is g / 6 at 20%
    SELECT *,
        sign(disc_gross_c) * ((2 * abs(disc_gross_c) + 6) // 12) AS vat_c,
        gross_c - sign(gross_c) * ((2 * abs(gross_c) + 6) // 12) AS net_charge_c,
        discount_c - sign(discount_c) * ((2 * abs(discount_c) + 6) // 12) AS net_discount_c
    FROM paid
)
SELECT
    p.txn_ref AS transaction_id, s.canonical_site_id, s.site_name, s.city, s.capacity, s.site_type,
    s.payment_type, p.vrm, CAST(NULL AS VARCHAR) AS ticket_number,
    p.entry_ts AS entry_timestamp, p.exit_ts AS exit_timestamp, p.paid_ts AS transaction_time,
    CASE WHEN p.stay > 0 THEN p.stay
         WHEN p.entry_ts IS NOT NULL AND p.exit_ts IS NOT NULL
         THEN CAST((epoch_ms(p.exit_ts) - epoch_ms(p.entry_ts)) // 60000 AS INTEGER) END AS duration_minutes,
    CAST(NULL AS INTEGER) AS paid_duration_minutes,
    upper(regexp_replace(trim(p.payment_type), '\s+', '_', 'g')) AS payment_method,
    p.card_scheme,
    CAST(CAST(p.gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS gross_charge,
    p.discount_code, p.product_id,
    CAST(CAST(p.discount_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discount_amount,
    CAST(CAST(p.disc_gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discounted_gross,
    CAST(0.2 AS DECIMAL(5,4)) AS vat_rate,
    CAST(CAST(p.vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS vat_amount,
    CAST(CAST(p.net_charge_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_charge,
    CAST(CAST(p.net_discount_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_discount_amount,
    CAST(CAST(p.disc_gross_c - p.vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_amount_paid,
    CAST(CAST(p.disc_gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS amount_paid,
    p.psp, p.acquirer, p.psp_reference, 'VENDPARK' AS provider, p._ingested_at, p._source_file
FROM vat p
LEFT JOIN sites s ON s.vendpark_slug = p.car_park_slug
