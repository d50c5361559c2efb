-- ParkTech feed rows, one per id (earliest entry; NULL or unparseable entries
-- last; then load time, file and every other column as text), all rows
-- without an id kept.
WITH ranked AS (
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
)
SELECT transaction_id, site_id, site_name, vrm, entry_timestamp, exit_timestamp, transaction_time, duration_minutes,
    payment_method, card_scheme, gross_charge, discount_code, product_id, discount_amount, discounted_charge,
    vat_rate, vat_amount, amount_paid, psp, acquirer, psp_reference, _source_file, _ingested_at
FROM ranked WHERE transaction_id IS NULL OR rn = 1
