-- Legacy monthly revenue and count per acquirer and processor.
WITH daily AS (
    SELECT CAST(entry_timestamp AS DATE) AS d, psp, acquirer, count(transaction_id) AS n,
        CAST(sum(charge_amount) AS DECIMAL(12,2)) AS r
    FROM legacy_transactions GROUP BY 1, 2, 3
)
SELECT strftime(d, '%Y-%m') AS month_label, acquirer, psp, CAST(sum(r) AS DECIMAL(12,2)) AS monthly_revenue,
    CAST(sum(n) AS BIGINT) AS monthly_transactions
FROM daily GROUP BY 1, 2, 3
