-- Count, revenue and share of each payment method per site, from the
-- conformed fact `transactions`.
WITH g AS (
    SELECT canonical_site_id, site_name, site_type, provider, payment_method,
        count(transaction_id) AS transaction_count,
        CAST(sum(amount_paid) AS DECIMAL(12,2)) AS total_amount_paid,
        CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS total_net_paid,
        sum(CAST(amount_paid * 100 AS BIGINT)) AS paid_sum, count(amount_paid) AS paid_n
    FROM transactions
    GROUP BY canonical_site_id, site_name, site_type, provider, payment_method
),
w AS (
    SELECT *, sum(transaction_count) OVER (PARTITION BY canonical_site_id) AS site_n FROM g
)
SELECT canonical_site_id, site_name, site_type, provider, payment_method, transaction_count,
    total_amount_paid, total_net_paid,
    CASE WHEN paid_n > 0 THEN CAST(CAST(sign(paid_sum) * ((2 * abs(paid_sum) + paid_n) // (2 * paid_n))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_amount_paid,
    CASE WHEN canonical_site_id IS NOT NULL AND site_n > 0
         THEN CAST(CAST((2 * 1000 * transaction_count + site_n) // (2 * site_n) AS DECIMAL(18,0)) * 0.1
              AS DECIMAL(10,1)) END AS pct_of_site_transactions
FROM w
