-- Expected processor and acquirer for each (provider, method, scheme) of the
-- fact `transactions`.
WITH routes AS (SELECT DISTINCT provider, card_class, psp, acquirer FROM processor_routes),
combos AS (
    SELECT provider, payment_method, card_scheme, count(*) AS rows,
        CASE WHEN payment_method = 'CASH' THEN 'CASH' WHEN card_scheme = 'AMEX' THEN 'AMEX' ELSE 'CARD' END AS card_class
    FROM transactions GROUP BY provider, payment_method, card_scheme
)
SELECT c.provider, c.payment_method, c.card_scheme, c.card_class, r.psp, r.acquirer, c.rows
FROM combos c LEFT JOIN routes r ON r.provider = c.provider AND r.card_class = c.card_class
