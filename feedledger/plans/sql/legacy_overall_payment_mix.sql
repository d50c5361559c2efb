-- Legacy estate-wide count and revenue per payment method.
WITH sites AS (
    SELECT canonical_site_id, site_name, provider, payment_method, count(transaction_id) AS n,
        CAST(sum(charge_amount) AS DECIMAL(12,2)) AS r
    FROM legacy_transactions GROUP BY 1, 2, 3, 4
)
SELECT payment_method, CAST(sum(n) AS BIGINT) AS total_transactions, CAST(sum(r) AS DECIMAL(12,2)) AS total_revenue
FROM sites GROUP BY payment_method
