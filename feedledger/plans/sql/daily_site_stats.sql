-- Peak and mean daily revenue and counts per site from the fact `transactions`.
WITH days AS (
    SELECT canonical_site_id, CAST(transaction_time AS DATE) AS d,
        sum(amount_paid) AS rev, count(transaction_id) AS cnt
    FROM transactions GROUP BY 1, 2
),
s AS (
    SELECT canonical_site_id, max(rev) AS peak_rev, max(cnt) AS peak_cnt,
        sum(CAST(rev * 100 AS BIGINT)) AS rev_sum, count(rev) AS rev_n, sum(cnt) AS cnt_sum, count(*) AS n_days
    FROM days GROUP BY 1
)
SELECT canonical_site_id, CAST(peak_rev AS DECIMAL(12,2)) AS peak_daily_revenue, peak_cnt AS peak_daily_transactions,
    CASE WHEN rev_n > 0 THEN CAST(CAST(sign(rev_sum) * ((2 * abs(rev_sum) + rev_n) // (2 * rev_n))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_daily_revenue,
    CAST(CAST((20 * cnt_sum + n_days) // (2 * n_days) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) AS avg_daily_transactions
FROM s
