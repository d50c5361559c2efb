-- Routing periods by provider and card class of the facts `transactions` and
-- `legacy_transactions`.  Two days are in one period if they have the same
-- route and no day between them has another.
WITH paid AS (
    SELECT provider, payment_method, card_scheme, psp, acquirer, CAST(transaction_time AS DATE) AS day FROM transactions
    UNION ALL
    SELECT provider, payment_method, card_scheme, psp, acquirer, CAST(entry_timestamp AS DATE) FROM legacy_transactions
),
routed AS (
    SELECT provider, CASE WHEN payment_method = 'CASH' THEN 'CASH' WHEN card_scheme = 'AMEX' THEN 'AMEX' ELSE 'CARD' END
        AS card_class, day, psp, acquirer, count(*) AS seen
    FROM paid WHERE day IS NOT NULL AND psp IS NOT NULL AND acquirer IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT provider, card_class, day, psp, acquirer FROM routed
    QUALIFY row_number() OVER (PARTITION BY provider, card_class, day ORDER BY seen DESC, psp, acquirer) = 1
),
placed AS (
    SELECT d.*, (SELECT count(*) FROM days e WHERE e.provider = d.provider AND e.card_class = d.card_class
                   AND e.day < d.day AND (e.psp, e.acquirer) <> (d.psp, d.acquirer)) AS others_before
    FROM days d
)
SELECT p.provider, p.card_class, min(p.day) AS valid_from, max(p.day) AS valid_to, p.psp, p.acquirer,
    CAST(sum(r.seen) AS BIGINT) AS payments,
    CAST(coalesce(sum(r.seen) FILTER (WHERE (r.psp, r.acquirer) <> (p.psp, p.acquirer)), 0) AS BIGINT) AS off_route,
    EXISTS (SELECT 1 FROM processor_routes q WHERE q.provider = p.provider AND q.card_class = p.card_class
              AND q.psp = p.psp AND q.acquirer = p.acquirer) AS current_rule
FROM placed p JOIN routed r ON r.provider = p.provider AND r.card_class = p.card_class AND r.day = p.day
GROUP BY p.provider, p.card_class, p.psp, p.acquirer, p.others_before
