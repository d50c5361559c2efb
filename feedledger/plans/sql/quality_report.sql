-- The nine data-quality rules over the conformed fact `transactions`; a
-- predicate that is NULL is not a violation.
SELECT * FROM (VALUES
    (1, 'null_gross', (SELECT count(*) FROM transactions WHERE gross_charge IS NULL)),
    (2, 'unknown_method', (SELECT count(*) FROM transactions WHERE payment_method = 'UNKNOWN')),
    (3, 'method_not_upper', (SELECT count(*) FROM transactions WHERE payment_method <> upper(payment_method))),
    (4, 'negative_duration', (SELECT count(*) FROM transactions WHERE duration_minutes < 0)),
    (5, 'unmatched_site', (SELECT count(*) FROM transactions WHERE canonical_site_id IS NULL)),
    (6, 'barrierless_with_duration', (SELECT count(*) FROM transactions
        WHERE site_type = 'barrierless' AND duration_minutes IS NOT NULL)),
    (7, 'paid_duration_elsewhere', (SELECT count(*) FROM transactions
        WHERE site_type <> 'barrierless' AND paid_duration_minutes IS NOT NULL)),
    (8, 'net_paid_mismatch', (SELECT count(*) FROM transactions
        WHERE abs(12 * CAST(net_amount_paid * 100 AS BIGINT) - 10 * CAST(amount_paid * 100 AS BIGINT)) > 10)),
    (9, 'discount_residual', (SELECT count(*) FROM transactions
        WHERE abs(discount_amount + discounted_gross - gross_charge) > 0.01))
) AS rules(rule_id, rule_name, violations)
