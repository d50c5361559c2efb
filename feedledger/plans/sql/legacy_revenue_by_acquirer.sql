-- Legacy daily revenue per processor and acquirer, dated by entry.
WITH g AS (
    SELECT CAST(entry_timestamp AS DATE) AS transaction_date, psp, acquirer, count(transaction_id) AS transaction_count,
        CAST(sum(charge_amount) AS DECIMAL(12,2)) AS total_revenue,
        sum(CAST(charge_amount * 100 AS BIGINT)) AS cs, count(charge_amount) AS cn,
        count(DISTINCT canonical_site_id) AS sites_count
    FROM legacy_transactions GROUP BY 1, 2, 3
)
SELECT transaction_date, psp, acquirer, transaction_count, total_revenue,
    CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(12,2)) END AS avg_charge,
    sites_count
FROM g
