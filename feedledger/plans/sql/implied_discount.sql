-- EasyEntry's implied discount for each distinct (full, discounted) price pair.
WITH prices AS (
    SELECT
        CAST(CASE WHEN starts_with(trim(full_price), '-') THEN -1 ELSE 1 END
             * TRY_CAST(regexp_replace(full_price, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS full_price,
        CAST(CASE WHEN starts_with(trim(discounted_price), '-') THEN -1 ELSE 1 END
             * TRY_CAST(regexp_replace(discounted_price, '[^0-9.]', '', 'g') AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS discounted_price
    FROM easyentry_payments
)
SELECT full_price, discounted_price, CAST(full_price - discounted_price AS DECIMAL(12,2)) AS discount_amount,
       count(*) AS rows
FROM prices
WHERE full_price IS NOT NULL AND discounted_price IS NOT NULL
GROUP BY full_price, discounted_price
