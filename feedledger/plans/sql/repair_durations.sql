-- How each provider's stay durations were obtained after cleansing, with the
-- minutes they add up to.  ParkTech rows are first deduplicated.
WITH pt AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY CASE WHEN regexp_full_match(entry_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                      THEN try_strptime(entry_timestamp, '%Y-%m-%dT%H:%M:%SZ') END ASC NULLS LAST,
                 _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST,
                 site_id ASC NULLS LAST, site_name ASC NULLS LAST, vrm ASC NULLS LAST,
                 entry_timestamp ASC NULLS LAST, exit_timestamp ASC NULLS LAST, transaction_time ASC NULLS LAST,
                 duration_minutes ASC NULLS LAST, payment_method ASC NULLS LAST, card_scheme ASC NULLS LAST,
                 gross_charge ASC NULLS LAST, discount_code ASC NULLS LAST, product_id ASC NULLS LAST,
                 discount_amount ASC NULLS LAST, discounted_charge ASC NULLS LAST, vat_rate ASC NULLS LAST,
                 vat_amount ASC NULLS LAST, amount_paid ASC NULLS LAST, psp ASC NULLS LAST,
                 acquirer ASC NULLS LAST, psp_reference ASC NULLS LAST) AS rn
    FROM parktech_payments
),
pt_rows AS (
    SELECT 'PARKTECH' AS provider,
        CASE WHEN regexp_full_match(trim(duration_minutes), '[+-]?\d+') THEN TRY_CAST(trim(duration_minutes) AS INTEGER) END AS d
    FROM pt WHERE transaction_id IS NULL OR rn = 1
),
vp AS (
    SELECT
        CASE WHEN regexp_full_match(trim(stay_minutes), '[+-]?\d+') THEN TRY_CAST(trim(stay_minutes) AS INTEGER) END AS stay,
        CASE WHEN regexp_full_match(arrival, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(arrival, '%d/%m/%Y %H:%M') END AS entry_ts,
        CASE WHEN regexp_full_match(departure, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(departure, '%d/%m/%Y %H:%M') END AS exit_raw
    FROM vendpark_payments
),
vp_rows AS (
    SELECT 'VENDPARK' AS provider,
        CASE WHEN stay > 0 THEN 'reported' WHEN entry_ts IS NOT NULL AND exit_ts IS NOT NULL THEN 'recomputed'
             ELSE 'missing' END AS outcome,
        CASE WHEN stay > 0 THEN stay WHEN entry_ts IS NOT NULL AND exit_ts IS NOT NULL
             THEN CAST((epoch_ms(exit_ts) - epoch_ms(entry_ts)) // 60000 AS INTEGER) END AS d
    FROM (SELECT *, CASE WHEN exit_raw < entry_ts THEN NULL ELSE exit_raw END AS exit_ts FROM vp)
),
ee AS (
    SELECT
        CASE WHEN regexp_full_match(trim(duration_mins), '[+-]?\d+') THEN TRY_CAST(trim(duration_mins) AS INTEGER) END AS dur,
        CASE WHEN regexp_full_match(entry_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(entry_time, '%Y-%m-%dT%H:%M:%SZ') END AS entry_ts,
        CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(exit_time, '%Y-%m-%dT%H:%M:%SZ') END AS exit_ts
    FROM easyentry_payments
),
ee_rows AS (
    SELECT 'EASYENTRY' AS provider,
        CASE WHEN dur < 0 THEN 'absolute' WHEN dur > 0 THEN 'reported'
             WHEN entry_ts IS NOT NULL AND exit_ts IS NOT NULL THEN 'recomputed' ELSE 'missing' END AS outcome,
        CASE WHEN dur < 0 THEN -dur WHEN dur > 0 THEN dur WHEN entry_ts IS NOT NULL AND exit_ts IS NOT NULL
             THEN CAST((epoch_ms(exit_ts) - epoch_ms(entry_ts)) // 60000 AS INTEGER) END AS d
    FROM ee
),
all_rows AS (
    SELECT provider, CASE WHEN d IS NOT NULL THEN 'reported' ELSE 'missing' END AS outcome, d FROM pt_rows
    UNION ALL SELECT provider, outcome, d FROM vp_rows
    UNION ALL SELECT provider, outcome, d FROM ee_rows
)
SELECT provider, outcome, count(*) AS rows, CAST(sum(d) AS BIGINT) AS total_minutes
FROM all_rows GROUP BY provider, outcome
