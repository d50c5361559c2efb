-- Estate-wide totals per payment method (the per-site breakdown re-summed).
WITH sites AS (
    SELECT canonical_site_id, site_name, site_type, provider, payment_method, count(transaction_id) AS n,
        CAST(sum(amount_paid) AS DECIMAL(12,2)) AS paid, CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS net
    FROM transactions GROUP BY 1, 2, 3, 4, 5
)
SELECT payment_method, CAST(sum(n) AS BIGINT) AS total_transactions,
    CAST(sum(paid) AS DECIMAL(12,2)) AS total_gross_paid, CAST(sum(net) AS DECIMAL(12,2)) AS total_net_paid
FROM sites GROUP BY payment_method
