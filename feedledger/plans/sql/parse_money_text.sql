-- Distinct EasyEntry money texts and their signed decimal values.
WITH cells AS (
    SELECT unnest([full_price, discounted_price, tax_amount, charged]) AS raw_text FROM easyentry_payments
)
SELECT raw_text,
       CAST(CASE WHEN starts_with(trim(raw_text), '-') THEN -1 ELSE 1 END
            * TRY_CAST(regexp_replace(raw_text, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS amount,
       count(*) AS rows
FROM cells
WHERE raw_text IS NOT NULL
GROUP BY raw_text
