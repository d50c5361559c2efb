-- Daily revenue per site from the conformed fact `transactions`.  Means and
-- percentages are exact quotients of whole numbers rounded half away from
-- zero: h(n, d) = sign(n)*sign(d)*((2|n| + |d|) // (2|d|)).
WITH t AS (
    SELECT *, CAST(transaction_time AS DATE) AS transaction_date,
           COALESCE(duration_minutes, paid_duration_minutes) AS eff,
           CAST(gross_charge * 100 AS BIGINT) AS gross_c
    FROM transactions
),
g AS (
    SELECT transaction_date, canonical_site_id, site_name, city, capacity, site_type, provider,
        count(transaction_id) AS transaction_count,
        sum(gross_charge) AS total_gross_charge, sum(discount_amount) AS total_discounts,
        sum(discounted_gross) AS total_discounted_gross, sum(vat_amount) AS total_vat,
        sum(net_amount_paid) AS total_net_paid, sum(amount_paid) AS total_amount_paid,
        sum(gross_c) AS gross_sum, count(gross_c) AS gross_n, sum(eff) AS dur_sum, count(eff) AS dur_n,
        count(*) FILTER (WHERE amount_paid = 0) AS free_transactions,
        count(*) FILTER (WHERE discount_code IS NOT NULL AND discount_code <> '') AS discounted_transactions,
        count(*) FILTER (WHERE payment_method = 'CASH') AS cash_transactions,
        count(DISTINCT vrm) AS unique_vrms
    FROM t
    GROUP BY transaction_date, canonical_site_id, site_name, city, capacity, site_type, provider
)
SELECT transaction_date, canonical_site_id, site_name, city, capacity, site_type, provider, transaction_count,
    CAST(total_gross_charge AS DECIMAL(12,2)) AS total_gross_charge,
    CAST(total_discounts AS DECIMAL(12,2)) AS total_discounts,
    CAST(total_discounted_gross AS DECIMAL(12,2)) AS total_discounted_gross,
    CAST(total_vat AS DECIMAL(12,2)) AS total_vat,
    CAST(total_net_paid AS DECIMAL(12,2)) AS total_net_paid,
    CAST(total_amount_paid AS DECIMAL(12,2)) AS total_amount_paid,
    CASE WHEN gross_n > 0 THEN CAST(CAST(sign(gross_sum) * ((2 * abs(gross_sum) + gross_n) // (2 * gross_n))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_gross_charge,
    CASE WHEN dur_n > 0 THEN CAST(CAST(sign(dur_sum) * ((2 * abs(10 * dur_sum) + dur_n) // (2 * dur_n))
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS avg_duration_minutes,
    free_transactions, discounted_transactions, cash_transactions, unique_vrms,
    CASE WHEN capacity <> 0 THEN CAST(CAST(sign(capacity) * ((2 * 1000 * transaction_count + abs(capacity))
         // (2 * abs(capacity))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS occupancy_rate_pct
FROM g
