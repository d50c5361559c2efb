-- Legacy VendPark rows as legacy canonical transactions (every column but
-- _cleansed_at); the charge is cast as delivered, with no VAT conversion.
WITH sites AS (
    SELECT canonical_site_id, site_name, city, vendpark_slug,
           CASE WHEN regexp_full_match(trim(capacity), '[+-]?\d+') THEN CAST(trim(capacity) AS INTEGER) END AS capacity
    FROM site_map WHERE vendpark_slug IS NOT NULL
),
parsed AS (
    SELECT v.*,
        CASE WHEN regexp_full_match(arrival, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(arrival, '%d/%m/%Y %H:%M') END AS entry_ts,
        CASE WHEN regexp_full_match(departure, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(departure, '%d/%m/%Y %H:%M') END AS exit_parsed,
        CASE WHEN regexp_full_match(trim(stay_minutes), '[+-]?\d+') THEN TRY_CAST(trim(stay_minutes) AS INTEGER) END AS stay
    FROM vendpark_payments_v1 v
),
voided AS (
    SELECT *, CASE WHEN exit_parsed < entry_ts THEN NULL ELSE exit_parsed END AS exit_ts FROM parsed
)
SELECT p.txn_ref AS transaction_id, s.canonical_site_id, s.site_name, s.city, s.capacity,
    p.entry_ts AS entry_timestamp, p.exit_ts AS exit_timestamp,
    CASE WHEN p.stay > 0 THEN p.stay
         WHEN p.entry_ts IS NOT NULL AND p.exit_ts IS NOT NULL
         THEN CAST((epoch_ms(p.exit_ts) - epoch_ms(p.entry_ts)) // 60000 AS INTEGER) END AS duration_minutes,
    p.vehicle AS vehicle_type,
    upper(regexp_replace(trim(p.payment_type), '\s+', '_', 'g')) AS payment_method, p.card_scheme,
    TRY_CAST(p.amount_charged AS DECIMAL(12,2)) AS charge_amount,
    p.discount_code, p.product_id, p.psp, p.acquirer, p.psp_reference, 'VENDPARK' AS provider,
    p._ingested_at, p._source_file
FROM voided p
LEFT JOIN sites s ON s.vendpark_slug = p.car_park_slug
