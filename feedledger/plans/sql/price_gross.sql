-- Gross-basis billing of each distinct (site, duration, code) of ParkTech and
-- EasyEntry rows of the fact `transactions`, worked in pence;
-- h(n, d) = n/d rounded half away from zero.
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands),
stays AS (
    SELECT DISTINCT canonical_site_id, duration_minutes, discount_code FROM transactions
    WHERE provider IN ('PARKTECH', 'EASYENTRY') AND canonical_site_id IS NOT NULL AND duration_minutes IS NOT NULL
),
priced AS (
    SELECT s.*, d.kind, CAST(d.percent_off * 10000 AS BIGINT) AS pct,
        CAST(100 * COALESCE(
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
               AND b.max_minutes >= s.duration_minutes ORDER BY b.max_minutes LIMIT 1),
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
               ORDER BY b.max_minutes DESC LIMIT 1)) AS BIGINT) AS price_c,
        CAST(100 * COALESCE(
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
               AND b.max_minutes >= d.free_minutes ORDER BY b.max_minutes LIMIT 1),
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
               AND d.free_minutes IS NOT NULL ORDER BY b.max_minutes DESC LIMIT 1)) AS BIGINT) AS free_c
    FROM stays s LEFT JOIN discount_schemes d ON d.discount_code = s.discount_code
),
billed AS (
    SELECT *,
        CASE WHEN price_c IS NULL THEN NULL
             WHEN kind = 'FREE' THEN price_c
             WHEN kind = 'PERCENT' THEN sign(price_c * pct) * ((2 * abs(price_c * pct) + 10000) // 20000)
             WHEN kind = 'FREE_MINUTES' THEN least(price_c, free_c)
             ELSE 0 END AS discount_c
    FROM priced
),
paid AS (
    SELECT *, CASE WHEN price_c IS NOT NULL THEN greatest(price_c - discount_c, 0) END AS paid_c FROM billed
)
SELECT canonical_site_id, duration_minutes, discount_code,
    CAST(CAST(price_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS gross_charge,
    CAST(CAST(discount_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discount_amount,
    CAST(CAST(paid_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS amount_paid,
    CAST(CAST(sign(paid_c) * ((2 * abs(paid_c) + 6) // 12) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS vat_amount
FROM paid
