-- Gross, net, VAT and effective VAT rate per provider and processor, from
-- the conformed fact `transactions`.  The rate is 100 x VAT / net paid of
-- the rounded totals, rounded half away from zero to 2 places.
WITH g AS (
    SELECT provider, psp, count(transaction_id) AS transaction_count,
        CAST(sum(gross_charge) AS DECIMAL(12,2)) AS total_gross_charge,
        CAST(sum(net_charge) AS DECIMAL(12,2)) AS total_net_charge,
        CAST(sum(discount_amount) AS DECIMAL(12,2)) AS total_discount_gross,
        CAST(sum(discounted_gross) AS DECIMAL(12,2)) AS total_discounted_gross,
        CAST(sum(vat_amount) AS DECIMAL(12,2)) AS total_vat_collected,
        CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS total_net_paid,
        CAST(sum(amount_paid) AS DECIMAL(12,2)) AS total_gross_paid
    FROM transactions GROUP BY provider, psp
),
c AS (
    SELECT *, CAST(total_vat_collected * 100 AS BIGINT) AS v, CAST(total_net_paid * 100 AS BIGINT) AS np FROM g
)
SELECT provider, psp, transaction_count, total_gross_charge, total_net_charge, total_discount_gross,
    total_discounted_gross, total_vat_collected, total_net_paid, total_gross_paid,
    CASE WHEN np <> 0 THEN CAST(CAST(sign(v) * sign(np) * ((2 * abs(10000 * v) + abs(np)) // (2 * abs(np)))
         AS DECIMAL(18,0)) * 0.01 AS DECIMAL(8,2)) END AS effective_vat_rate_pct
FROM c
