-- Every distinct VendPark (net, discounted net) pair rebuilt to gross,
-- rounding after each step; worked in pence with h(n, d) = n/d rounded half
-- away from zero.
WITH pairs AS (
    SELECT DISTINCT TRY_CAST(net_charge AS DECIMAL(12,2)) AS net_charge,
        TRY_CAST(discounted_net AS DECIMAL(12,2)) AS discounted_net
    FROM vendpark_payments
),
c AS (
    SELECT *, CAST(net_charge * 100 AS BIGINT) AS n, CAST(discounted_net * 100 AS BIGINT) AS d FROM pairs
    WHERE net_charge IS NOT NULL AND discounted_net IS NOT NULL
),
g AS (SELECT *, sign(n) * ((2 * abs(12 * n) + 10) // 20) AS gross_c FROM c),
disc AS (
    SELECT *, CASE WHEN n <> 0 THEN sign(gross_c * (n - d)) * sign(n)
                   * ((2 * abs(gross_c * (n - d)) + abs(n)) // (2 * abs(n))) END AS discount_c
    FROM g
),
v AS (
    SELECT *, gross_c - discount_c AS dg_c,
        sign(gross_c - discount_c) * ((2 * abs(gross_c - discount_c) + 6) // 12) AS vat_c
    FROM disc
)
SELECT net_charge, discounted_net,
    CAST(CAST(gross_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS gross_charge,
    CAST(CAST(discount_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discount_amount,
    CAST(CAST(dg_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discounted_gross,
    CAST(0.2 AS DECIMAL(5,4)) AS vat_rate,
    CAST(CAST(vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS vat_amount,
    CAST(CAST(dg_c - vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_amount_paid,
    CAST(CAST(gross_c - sign(gross_c) * ((2 * abs(gross_c) + 6) // 12) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
        AS net_charge_out,
    CAST(CAST(discount_c - sign(discount_c) * ((2 * abs(discount_c) + 6) // 12) AS DECIMAL(18,0)) * 0.01
        AS DECIMAL(12,2)) AS net_discount_amount,
    CAST(CAST(dg_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS amount_paid
FROM v
