-- Every distinct gross-basis amount of the fact `transactions` (ParkTech gross,
-- discount and paid; EasyEntry gross, discount and discounted gross) and its
-- net at 20% VAT, worked in pence.
WITH amounts AS (
    SELECT DISTINCT amount FROM (
        SELECT unnest([gross_charge, discount_amount, amount_paid]) AS amount FROM transactions WHERE provider = 'PARKTECH'
        UNION ALL
        SELECT unnest([gross_charge, discount_amount, discounted_gross]) FROM transactions WHERE provider = 'EASYENTRY'
    ) WHERE amount IS NOT NULL
),
c AS (SELECT amount, CAST(amount * 100 AS BIGINT) AS a FROM amounts)
SELECT amount, CAST(CAST(sign(a) * ((2 * abs(10 * a) + 12) // 24) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_amount
FROM c
