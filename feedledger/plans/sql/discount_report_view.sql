-- The discount mart ranked by use (then label, then product, NULL last).
WITH g AS (
    SELECT CASE WHEN discount_code IS NULL OR discount_code = '' THEN 'NO_DISCOUNT' ELSE discount_code END
               AS discount_label,
        product_id, count(transaction_id) AS transaction_count,
        CAST(sum(gross_charge) AS DECIMAL(12,2)) AS gv, CAST(sum(discount_amount) AS DECIMAL(12,2)) AS dg,
        CAST(sum(amount_paid) AS DECIMAL(12,2)) AS gross_revenue_collected
    FROM transactions GROUP BY 1, 2
),
c AS (SELECT *, CAST(dg * 100 AS BIGINT) AS d_c, CAST(gv * 100 AS BIGINT) AS g_c FROM g)
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, discount_label, product_id NULLS LAST) AS INTEGER)
        AS rank,
    discount_label, product_id, transaction_count, dg AS total_discount_gross, gross_revenue_collected,
    CASE WHEN g_c <> 0 THEN CAST(CAST(sign(d_c) * sign(g_c) * ((2 * abs(1000 * d_c) + abs(g_c)) // (2 * abs(g_c)))
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS discount_pct_of_gross
FROM c
