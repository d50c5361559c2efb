-- Expected legacy charge per (site, duration, code, vehicle) of the legacy fact
-- `legacy_transactions`, with the badge rule, against the delivered charges.
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands),
badges AS (
    SELECT badge_vehicle, min(discount_code) AS badge_code FROM discount_schemes
    WHERE badge_vehicle IS NOT NULL GROUP BY badge_vehicle
),
combos AS (
    SELECT canonical_site_id, duration_minutes, discount_code, vehicle_type, count(*) AS rows_n,
        list(charge_amount) AS charges
    FROM legacy_transactions
    WHERE canonical_site_id IS NOT NULL AND duration_minutes IS NOT NULL
    GROUP BY canonical_site_id, duration_minutes, discount_code, vehicle_type
),
priced AS (
    SELECT c.*, d.kind, CAST(d.percent_off * 10000 AS BIGINT) AS pct, g.badge_code,
        COALESCE(
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = c.canonical_site_id
               AND b.max_minutes >= c.duration_minutes ORDER BY b.max_minutes LIMIT 1),
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = c.canonical_site_id
               ORDER BY b.max_minutes DESC LIMIT 1)) AS price,
        CAST(100 * COALESCE(
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = c.canonical_site_id
               AND b.max_minutes >= d.free_minutes ORDER BY b.max_minutes LIMIT 1),
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = c.canonical_site_id
               AND d.free_minutes IS NOT NULL ORDER BY b.max_minutes DESC LIMIT 1)) AS BIGINT) AS free_c
    FROM combos c
    LEFT JOIN discount_schemes d ON d.discount_code = c.discount_code
    LEFT JOIN badges g ON g.badge_vehicle = c.vehicle_type
),
expected AS (
    SELECT *, CAST(100 * price AS BIGINT) AS price_c FROM priced
),
charged AS (
    SELECT *,
        CASE WHEN badge_code IS NOT NULL THEN 0
             WHEN kind = 'FREE' THEN 0
             WHEN kind = 'PERCENT' THEN sign(price_c * (10000 - pct)) * ((2 * abs(price_c * (10000 - pct)) + 10000) // 20000)
             WHEN kind = 'FREE_MINUTES' THEN greatest(price_c - free_c, 0)
             ELSE price_c END AS expected_c
    FROM expected
)
SELECT canonical_site_id, duration_minutes, discount_code, vehicle_type,
    CAST(price AS DECIMAL(10,2)) AS price,
    CASE WHEN badge_code IS NOT NULL THEN badge_code ELSE discount_code END AS expected_code,
    CAST(CAST(expected_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS expected_charge,
    rows_n AS rows,
    len(list_filter(charges, lambda x: x <> CAST(CAST(expected_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)))) AS mismatched
FROM charged
