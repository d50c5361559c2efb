-- The five legacy data-quality rules over the legacy fact `legacy_transactions`.
SELECT * FROM (VALUES
    (1, 'null_charge', (SELECT count(*) FROM legacy_transactions WHERE charge_amount IS NULL)),
    (2, 'unknown_method', (SELECT count(*) FROM legacy_transactions WHERE payment_method = 'UNKNOWN')),
    (3, 'method_not_upper', (SELECT count(*) FROM legacy_transactions WHERE payment_method <> upper(payment_method))),
    (4, 'negative_duration', (SELECT count(*) FROM legacy_transactions WHERE duration_minutes < 0)),
    (5, 'unmatched_site', (SELECT count(*) FROM legacy_transactions WHERE canonical_site_id IS NULL))
) AS rules(rule_id, rule_name, violations)
