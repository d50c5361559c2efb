-- Cost and revenue per discount scheme (NO_DISCOUNT for a NULL or empty
-- code), from the conformed fact `transactions`.
WITH g AS (
    SELECT CASE WHEN discount_code IS NULL OR discount_code = '' THEN 'NO_DISCOUNT' ELSE discount_code END
               AS discount_label,
        product_id, count(transaction_id) AS transaction_count,
        CAST(sum(gross_charge) AS DECIMAL(12,2)) AS gross_value_before_discount,
        CAST(sum(discount_amount) AS DECIMAL(12,2)) AS total_discount_gross,
        CAST(sum(discounted_gross) AS DECIMAL(12,2)) AS total_discounted_gross,
        CAST(sum(vat_amount) AS DECIMAL(12,2)) AS vat_collected,
        CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS net_revenue_collected,
        CAST(sum(amount_paid) AS DECIMAL(12,2)) AS gross_revenue_collected,
        sum(CAST(amount_paid * 100 AS BIGINT)) AS paid_sum, count(amount_paid) AS paid_n,
        count(DISTINCT canonical_site_id) AS sites_used_at
    FROM transactions GROUP BY 1, 2
),
c AS (
    SELECT *, CAST(total_discount_gross * 100 AS BIGINT) AS dg, CAST(gross_value_before_discount * 100 AS BIGINT) AS gv
    FROM g
)
SELECT discount_label, product_id, transaction_count, gross_value_before_discount, total_discount_gross,
    total_discounted_gross, vat_collected, net_revenue_collected, gross_revenue_collected,
    CASE WHEN paid_n > 0 THEN CAST(CAST(sign(paid_sum) * ((2 * abs(paid_sum) + paid_n) // (2 * paid_n))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_amount_paid,
    sites_used_at,
    CASE WHEN gv <> 0 THEN CAST(CAST(sign(dg) * sign(gv) * ((2 * abs(1000 * dg) + abs(gv)) // (2 * abs(gv)))
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS discount_pct_of_gross
FROM c
