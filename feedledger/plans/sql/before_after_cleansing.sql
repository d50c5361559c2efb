-- VendPark's delivered paid and VAT text beside the amounts rebuilt from net,
-- one row per feed line; worked in pence.
WITH c AS (
    SELECT txn_ref, amount_paid AS raw_paid, vat_amount AS raw_vat,
        CAST(TRY_CAST(net_charge AS DECIMAL(12,2)) * 100 AS BIGINT) AS n,
        CAST(TRY_CAST(discounted_net AS DECIMAL(12,2)) * 100 AS BIGINT) AS d
    FROM vendpark_payments
),
g AS (SELECT *, sign(n) * ((2 * abs(12 * n) + 10) // 20) AS gross_c FROM c),
disc AS (
    SELECT *, CASE WHEN n <> 0 THEN sign(gross_c * (n - d)) * sign(n)
                   * ((2 * abs(gross_c * (n - d)) + abs(n)) // (2 * abs(n))) END AS discount_c
    FROM g
),
v AS (
    SELECT *, gross_c - discount_c AS paid_c,
        sign(gross_c - discount_c) * ((2 * abs(gross_c - discount_c) + 6) // 12) AS vat_c
    FROM disc
),
out AS (
    SELECT txn_ref AS transaction_id, raw_paid AS raw_amount_paid,
        CAST(CAST(paid_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS amount_paid,
        raw_vat AS raw_vat_amount,
        CAST(CAST(vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS vat_amount
    FROM v
)
SELECT transaction_id, raw_amount_paid, amount_paid, raw_vat_amount, vat_amount,
    TRY_CAST(raw_amount_paid AS DECIMAL(12,2)) IS DISTINCT FROM amount_paid AS paid_changed
FROM out
