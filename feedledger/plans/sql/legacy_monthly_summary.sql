-- One row per site and entry month from the legacy fact `legacy_transactions`:
-- totals over the single charge, mix percentages and daily figures.
WITH t AS (
    SELECT *, CAST(entry_timestamp AS DATE) AS d,
           strftime(CAST(entry_timestamp AS DATE), '%Y-%m') AS month_label,
           CAST(charge_amount * 100 AS BIGINT) AS charge_c
    FROM legacy_transactions
),
m AS (
    SELECT month_label, canonical_site_id, site_name, city, capacity, provider,
        count(transaction_id) AS n, sum(charge_amount) AS rev, sum(charge_c) AS cs, count(charge_c) AS cn,
        sum(duration_minutes) AS ds, count(duration_minutes) AS dn,
        count(*) FILTER (WHERE payment_method = 'CASH') AS cash,
        count(*) FILTER (WHERE acquirer = 'AMEX') AS amex,
        count(*) FILTER (WHERE discount_code IS NOT NULL) AS disc,
        count(DISTINCT d) AS active_days
    FROM t GROUP BY month_label, canonical_site_id, site_name, city, capacity, provider
),
days AS (
    SELECT month_label, canonical_site_id, d, sum(charge_amount) AS rev, count(transaction_id) AS cnt
    FROM t WHERE canonical_site_id IS NOT NULL GROUP BY month_label, canonical_site_id, d
),
stats AS (
    SELECT month_label, canonical_site_id, max(rev) AS peak_rev, max(cnt) AS peak_cnt,
        sum(CAST(rev * 100 AS BIGINT)) AS rev_sum, count(rev) AS rev_n, sum(cnt) AS cnt_sum, count(*) AS n_days
    FROM days GROUP BY month_label, canonical_site_id
)
SELECT m.month_label, m.canonical_site_id, m.site_name, m.city, m.capacity, m.provider,
    m.n AS total_transactions, CAST(m.rev AS DECIMAL(12,2)) AS total_revenue,
    CASE WHEN m.cn > 0 THEN CAST(CAST(sign(m.cs) * ((2 * abs(m.cs) + m.cn) // (2 * m.cn))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_charge_per_transaction,
    CASE WHEN m.dn > 0 THEN CAST(CAST(sign(m.ds) * ((2 * abs(10 * m.ds) + m.dn) // (2 * m.dn))
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_duration_minutes,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.cash + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS cash_pct,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.amex + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS amex_pct,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.disc + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS discounted_pct,
    m.active_days,
    CAST(s.peak_rev AS DECIMAL(12,2)) AS peak_daily_revenue, s.peak_cnt AS peak_daily_transactions,
    CASE WHEN s.rev_n > 0 THEN CAST(CAST(sign(s.rev_sum) * ((2 * abs(s.rev_sum) + s.rev_n) // (2 * s.rev_n))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_daily_revenue,
    CASE WHEN s.n_days > 0 THEN CAST(CAST((2 * 10 * s.cnt_sum + s.n_days) // (2 * s.n_days)
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_daily_transactions
FROM m
LEFT JOIN stats s ON s.month_label IS NOT DISTINCT FROM m.month_label AND s.canonical_site_id = m.canonical_site_id
