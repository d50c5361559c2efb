-- Each distinct raw payment method per provider and its canonical form.
SELECT 'PARKTECH' AS provider, payment_method AS raw_method,
       CASE WHEN payment_method = 'UNKNOWN' THEN NULL ELSE upper(trim(payment_method)) END AS payment_method,
       count(*) AS rows
FROM parktech_payments GROUP BY payment_method
UNION ALL
SELECT 'VENDPARK', payment_type, upper(regexp_replace(trim(payment_type), '\s+', '_', 'g')), count(*)
FROM vendpark_payments GROUP BY payment_type
UNION ALL
SELECT 'EASYENTRY', payment_method, upper(trim(payment_method)), count(*)
FROM easyentry_payments GROUP BY payment_method
