-- One row per site over the whole fact `transactions` under the label 2026-03:
-- totals, mix percentages, plate capture, and peak and mean daily figures of
-- the site over all its dates.
WITH t AS (
    SELECT *, CAST(transaction_time AS DATE) AS d,
           '2026-03' AS month_label,
           COALESCE(duration_minutes, paid_duration_minutes) AS eff,
           CAST(gross_charge * 100 AS BIGINT) AS gross_c
    FROM transactions
),
m AS (
    SELECT month_label, canonical_site_id, site_name, city, capacity, site_type, provider,
        count(transaction_id) AS n,
        sum(gross_charge) AS tg, sum(discount_amount) AS td, sum(vat_amount) AS tv,
        sum(net_amount_paid) AS tn, sum(amount_paid) AS tp,
        sum(gross_c) AS gs, count(gross_c) AS gn, sum(eff) AS ds, count(eff) AS dn,
        count(*) FILTER (WHERE payment_method = 'CASH') AS cash,
        count(*) FILTER (WHERE acquirer = 'AMEX') AS amex,
        count(*) FILTER (WHERE discount_code IS NOT NULL AND discount_code <> '') AS disc,
        count(*) FILTER (WHERE vrm IS NOT NULL AND vrm <> '') AS plates,
        count(DISTINCT d) AS active_days
    FROM t GROUP BY month_label, canonical_site_id, site_name, city, capacity, site_type, provider
),
days AS (
    SELECT month_label, canonical_site_id, d, sum(amount_paid) AS rev, count(transaction_id) AS cnt
    FROM t WHERE canonical_site_id IS NOT NULL GROUP BY month_label, canonical_site_id, d
),
stats AS (
    SELECT month_label, canonical_site_id, max(rev) AS peak_rev, max(cnt) AS peak_cnt,
        sum(CAST(rev * 100 AS BIGINT)) AS rev_sum, count(rev) AS rev_n, sum(cnt) AS cnt_sum, count(*) AS n_days
    FROM days GROUP BY month_label, canonical_site_id
)
SELECT m.month_label, m.canonical_site_id, m.site_name, m.city, m.capacity, m.site_type, m.provider,
    m.n AS total_transactions,
    CAST(m.tg AS DECIMAL(12,2)) AS total_gross_charge, CAST(m.td AS DECIMAL(12,2)) AS total_discounts,
    CAST(m.tv AS DECIMAL(12,2)) AS total_vat, CAST(m.tn AS DECIMAL(12,2)) AS total_net_paid,
    CAST(m.tp AS DECIMAL(12,2)) AS total_amount_paid,
    CASE WHEN m.gn > 0 THEN CAST(CAST(sign(m.gs) * ((2 * abs(m.gs) + m.gn) // (2 * m.gn))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_gross_charge,
    CASE WHEN m.dn > 0 THEN CAST(CAST(sign(m.ds) * ((2 * abs(10 * m.ds) + m.dn) // (2 * m.dn))
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_duration_minutes,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.cash + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS cash_pct,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.amex + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS amex_pct,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.disc + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS discounted_pct,
    CASE WHEN m.n > 0 THEN CAST(CAST((2000 * m.plates + m.n) // (2 * m.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS vrm_capture_pct,
    m.active_days,
    CAST(s.peak_rev AS DECIMAL(12,2)) AS peak_daily_revenue, s.peak_cnt AS peak_daily_transactions,
    CASE WHEN s.rev_n > 0 THEN CAST(CAST(sign(s.rev_sum) * ((2 * abs(s.rev_sum) + s.rev_n) // (2 * s.rev_n))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_daily_revenue,
    CASE WHEN s.n_days > 0 THEN CAST(CAST((2 * 10 * s.cnt_sum + s.n_days) // (2 * s.n_days)
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_daily_transactions
FROM m
LEFT JOIN stats s ON s.month_label IS NOT DISTINCT FROM m.month_label AND s.canonical_site_id = m.canonical_site_id
