-- How far discount + discounted gross strays from gross across the fact
-- `transactions`; the mean is exact, rounded half away from zero to 6 places.
WITH d AS (
    SELECT discount_amount + discounted_gross - gross_charge AS diff FROM transactions
),
a AS (
    SELECT min(diff) AS min_diff, max(diff) AS max_diff, sum(CAST(diff * 100 AS BIGINT)) AS s, count(diff) AS n,
        count(*) FILTER (WHERE abs(diff) > 0.01) AS over_1p,
        count(*) FILTER (WHERE abs(diff) > 0.001) AS over_0p1,
        count(*) FILTER (WHERE diff <> 0) AS any_diff
    FROM d
)
SELECT CAST(min_diff AS DECIMAL(12,2)) AS min_diff, CAST(max_diff AS DECIMAL(12,2)) AS max_diff,
    CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * abs(10000 * s) + n) // (2 * n)) AS DECIMAL(24,0)) * 0.000001
         AS DECIMAL(18,6)) END AS avg_diff,
    n AS total_rows, over_1p, over_0p1, any_diff
FROM a
