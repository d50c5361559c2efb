-- Legacy revenue and mean stay per discount scheme (NO_DISCOUNT only for a
-- NULL code), from the legacy fact `legacy_transactions`.
WITH g AS (
    SELECT COALESCE(discount_code, 'NO_DISCOUNT') AS discount_label, product_id,
        count(transaction_id) AS transaction_count, CAST(sum(charge_amount) AS DECIMAL(12,2)) AS revenue_collected,
        sum(CAST(charge_amount * 100 AS BIGINT)) AS cs, count(charge_amount) AS cn,
        sum(duration_minutes) AS ds, count(duration_minutes) AS dn,
        count(DISTINCT canonical_site_id) AS sites_used_at
    FROM legacy_transactions GROUP BY 1, 2
)
SELECT discount_label, product_id, transaction_count, revenue_collected,
    CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(12,2)) END AS avg_charge,
    CASE WHEN dn > 0 THEN CAST(CAST(sign(ds) * ((2 * abs(10 * ds) + dn) // (2 * dn)) AS DECIMAL(18,0)) * 0.1
         AS DECIMAL(10,1)) END AS avg_duration_minutes,
    sites_used_at
FROM g
