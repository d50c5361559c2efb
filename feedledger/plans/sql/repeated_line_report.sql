-- Repeated feed lines per provider: copies within a file and lines re-sent in
-- a later file (NULL equals NULL when lines are compared).
WITH pt AS (
    SELECT count(*) AS n, count(DISTINCT _source_file) AS files FROM parktech_payments
    GROUP BY transaction_id, site_id, site_name, vrm, entry_timestamp, exit_timestamp, transaction_time,
        duration_minutes, payment_method, card_scheme, gross_charge, discount_code, product_id, discount_amount,
        discounted_charge, vat_rate, vat_amount, amount_paid, psp, acquirer, psp_reference
),
vp AS (
    SELECT count(*) AS n, count(DISTINCT _source_file) AS files FROM vendpark_payments
    GROUP BY car_park_slug, car_park_name, txn_ref, vrm, arrival, departure, transaction_time, stay_minutes,
        payment_type, card_scheme, net_charge, discount_code, product_id, discounted_net, vat_rate, vat_amount,
        amount_paid, psp, acquirer, psp_reference
),
ee AS (
    SELECT count(*) AS n, count(DISTINCT _source_file) AS files FROM easyentry_payments
    GROUP BY site_uuid, site_name, id, ticket_number, entry_time, exit_time, transaction_time, duration_mins,
        payment_method, card_scheme, full_price, discount_code, product_id, discounted_price, vat_pct, tax_amount,
        charged, psp, acquirer, psp_reference
)
SELECT 'PARKTECH' AS provider, sum(n) AS lines, count(*) AS distinct_lines, sum(n) - sum(files) AS copied_within_file,
    count(*) FILTER (WHERE files >= 2) AS resent_lines FROM pt
UNION ALL
SELECT 'VENDPARK', sum(n), count(*), sum(n) - sum(files), count(*) FILTER (WHERE files >= 2) FROM vp
UNION ALL
SELECT 'EASYENTRY', sum(n), count(*), sum(n) - sum(files), count(*) FILTER (WHERE files >= 2) FROM ee
