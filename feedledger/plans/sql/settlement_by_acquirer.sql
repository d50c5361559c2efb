-- Monthly settlement per acquirer and processor (sums of the daily acquirer
-- totals equal the monthly sums of the fact `transactions`).
WITH daily AS (
    SELECT CAST(transaction_time AS DATE) AS d, psp, acquirer, count(transaction_id) AS n,
        CAST(sum(gross_charge) AS DECIMAL(12,2)) AS g, CAST(sum(vat_amount) AS DECIMAL(12,2)) AS v,
        CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS np, CAST(sum(amount_paid) AS DECIMAL(12,2)) AS p
    FROM transactions GROUP BY 1, 2, 3
)
SELECT strftime(d, '%Y-%m') AS month_label, acquirer, psp,
    CAST(sum(g) AS DECIMAL(12,2)) AS monthly_gross, CAST(sum(v) AS DECIMAL(12,2)) AS monthly_vat,
    CAST(sum(np) AS DECIMAL(12,2)) AS monthly_net, CAST(sum(p) AS DECIMAL(12,2)) AS monthly_gross_paid,
    CAST(sum(n) AS BIGINT) AS monthly_transactions
FROM daily GROUP BY 1, 2, 3
