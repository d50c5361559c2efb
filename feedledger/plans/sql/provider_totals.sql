-- Gross, discount, VAT, net and paid totals per provider of the fact `transactions`.
SELECT provider,
    CAST(sum(gross_charge) AS DECIMAL(12,2)) AS total_gross, CAST(sum(discount_amount) AS DECIMAL(12,2)) AS total_discounts,
    CAST(sum(vat_amount) AS DECIMAL(12,2)) AS total_vat, CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS total_net_paid,
    CAST(sum(amount_paid) AS DECIMAL(12,2)) AS total_paid
FROM transactions GROUP BY provider
