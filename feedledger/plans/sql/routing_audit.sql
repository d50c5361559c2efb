-- Payments of the fact `transactions` whose processor or acquirer breaks the
-- provider's routing (a NULL on either side counts as a break).
WITH routes AS (SELECT DISTINCT provider, card_class, psp, acquirer FROM processor_routes),
classed AS (
    SELECT *, CASE WHEN payment_method = 'CASH' THEN 'CASH' WHEN card_scheme = 'AMEX' THEN 'AMEX' ELSE 'CARD' END
        AS card_class
    FROM transactions
)
SELECT c.provider, c.card_class, count(*) AS rows,
    count(*) FILTER (WHERE NOT coalesce(c.psp = r.psp AND c.acquirer = r.acquirer, false)) AS mismatched
FROM classed c LEFT JOIN routes r ON r.provider = c.provider AND r.card_class = c.card_class
GROUP BY c.provider, c.card_class
