-- Legacy count, revenue and share of each payment method per site, from the
-- legacy fact `legacy_transactions`.
WITH g AS (
    SELECT canonical_site_id, site_name, provider, payment_method, count(transaction_id) AS transaction_count,
        CAST(sum(charge_amount) AS DECIMAL(12,2)) AS total_revenue,
        sum(CAST(charge_amount * 100 AS BIGINT)) AS cs, count(charge_amount) AS cn
    FROM legacy_transactions GROUP BY 1, 2, 3, 4
),
w AS (SELECT *, sum(transaction_count) OVER (PARTITION BY canonical_site_id) AS site_n FROM g)
SELECT canonical_site_id, site_name, provider, payment_method, transaction_count, total_revenue,
    CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(12,2)) END AS avg_charge,
    CASE WHEN canonical_site_id IS NOT NULL AND site_n > 0
         THEN CAST(CAST((2000 * transaction_count + site_n) // (2 * site_n) AS DECIMAL(18,0)) * 0.1
              AS DECIMAL(10,1)) END AS pct_of_site_transactions
FROM w
