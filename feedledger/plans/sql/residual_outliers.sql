-- Fact rows whose discount and discounted gross miss gross by more than a penny.
SELECT transaction_id, provider, canonical_site_id, gross_charge, discount_amount, discounted_gross,
    CAST(discount_amount + discounted_gross - gross_charge AS DECIMAL(12,2)) AS diff
FROM transactions
WHERE abs(discount_amount + discounted_gross - gross_charge) > 0.01
