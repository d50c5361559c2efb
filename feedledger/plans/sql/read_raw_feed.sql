-- ParkTech's 21 feed columns: what reading its delivered CSV files returns.
SELECT transaction_id, site_id, site_name, vrm, entry_timestamp, exit_timestamp, transaction_time, duration_minutes,
    payment_method, card_scheme, gross_charge, discount_code, product_id, discount_amount, discounted_charge,
    vat_rate, vat_amount, amount_paid, psp, acquirer, psp_reference
FROM parktech_payments
