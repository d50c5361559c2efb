-- Provider and processor totals whose effective VAT rate strays more than
-- 0.05 from 20.00 (empty when all are close).
WITH g AS (
    SELECT provider, psp, CAST(CAST(sum(vat_amount) AS DECIMAL(12,2)) * 100 AS BIGINT) AS v,
        CAST(CAST(sum(net_amount_paid) AS DECIMAL(12,2)) * 100 AS BIGINT) AS np
    FROM transactions GROUP BY provider, psp
),
r AS (
    SELECT provider, psp, CASE WHEN np <> 0 THEN CAST(CAST(sign(v) * sign(np) * ((2 * abs(10000 * v) + abs(np))
           // (2 * abs(np))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(8,2)) END AS rate
    FROM g
)
SELECT provider, psp, rate AS effective_vat_rate_pct, CAST(rate - 20.00 AS DECIMAL(8,2)) AS deviation
FROM r WHERE rate IS NOT NULL AND abs(rate - 20.00) > 0.05
