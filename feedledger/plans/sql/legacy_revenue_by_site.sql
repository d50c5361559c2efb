-- Legacy daily revenue per site over the single charge, dated by entry, from
-- the legacy fact `legacy_transactions`.
WITH g AS (
    SELECT CAST(entry_timestamp AS DATE) AS transaction_date, canonical_site_id, site_name, city, capacity, provider,
        count(transaction_id) AS transaction_count, CAST(sum(charge_amount) AS DECIMAL(12,2)) AS total_revenue,
        sum(CAST(charge_amount * 100 AS BIGINT)) AS cs, count(charge_amount) AS cn,
        sum(duration_minutes) AS ds, count(duration_minutes) AS dn,
        count(*) FILTER (WHERE charge_amount = 0) AS free_transactions,
        count(*) FILTER (WHERE discount_code IS NOT NULL) AS discounted_transactions,
        count(*) FILTER (WHERE payment_method = 'CASH') AS cash_transactions
    FROM legacy_transactions GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT transaction_date, canonical_site_id, site_name, city, capacity, provider, transaction_count, total_revenue,
    CASE WHEN cn > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) + cn) // (2 * cn)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(12,2)) END AS avg_charge,
    CASE WHEN dn > 0 THEN CAST(CAST(sign(ds) * ((2 * abs(10 * ds) + dn) // (2 * dn)) AS DECIMAL(18,0)) * 0.1
         AS DECIMAL(10,1)) END AS avg_duration_minutes,
    free_transactions, discounted_transactions, cash_transactions,
    CASE WHEN capacity <> 0 THEN CAST(CAST(sign(capacity) * ((2 * 1000 * transaction_count + abs(capacity))
         // (2 * abs(capacity))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS occupancy_rate_pct
FROM g
