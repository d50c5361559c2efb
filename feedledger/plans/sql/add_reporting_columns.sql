-- Reporting date, effective stay and discount label of each fact row.
SELECT transaction_id, provider, CAST(transaction_time AS DATE) AS transaction_date,
    COALESCE(duration_minutes, paid_duration_minutes) AS effective_duration,
    CASE WHEN discount_code IS NULL OR discount_code = '' THEN 'NO_DISCOUNT' ELSE discount_code END AS discount_label
FROM transactions
