-- Net-basis billing of each distinct (site, duration, code) of VendPark rows
-- of the fact `transactions`: schemes apply to the net price; worked in pence.
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands),
stays AS (
    SELECT DISTINCT canonical_site_id, duration_minutes, discount_code FROM transactions
    WHERE provider = 'VENDPARK' AND canonical_site_id IS NOT NULL AND duration_minutes IS NOT NULL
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
net AS (
    SELECT *, sign(price_c) * ((2 * abs(10 * price_c) + 12) // 24) AS net_c,
              sign(free_c) * ((2 * abs(10 * free_c) + 12) // 24) AS free_net_c
    FROM priced
),
billed AS (
    SELECT *,
        CASE WHEN net_c IS NULL THEN NULL
             WHEN kind = 'FREE' THEN net_c
             WHEN kind = 'PERCENT' THEN sign(net_c * pct) * ((2 * abs(net_c * pct) + 10000) // 20000)
             WHEN kind = 'FREE_MINUTES' THEN least(net_c, free_net_c)
             ELSE 0 END AS discount_c
    FROM net
),
paid AS (
    SELECT *, CASE WHEN net_c IS NOT NULL THEN greatest(net_c - discount_c, 0) END AS dn_c FROM billed
),
vat AS (
    SELECT *, sign(dn_c) * ((2 * abs(dn_c) + 5) // 10) AS vat_c FROM paid
)
SELECT canonical_site_id, duration_minutes, discount_code,
    CAST(CAST(net_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_charge,
    CAST(CAST(discount_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS net_discount,
    CAST(CAST(dn_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS discounted_net,
    CAST(CAST(vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS vat_amount,
    CAST(CAST(dn_c + vat_c AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS amount_paid
FROM vat
