-- Typical stay for each prepaid (site, price) of barrierless rows of the fact
-- `transactions`: the band whose price was paid, 90 minutes when unknown.
WITH bands AS (
    SELECT canonical_site_id, price, min(band) AS band
    FROM (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands)
    GROUP BY canonical_site_id, price
),
pairs AS (
    SELECT canonical_site_id, gross_charge, count(*) AS rows FROM transactions
    WHERE site_type = 'barrierless' GROUP BY canonical_site_id, gross_charge
)
SELECT p.canonical_site_id, p.gross_charge, b.band,
    CASE b.band WHEN 1 THEN 45 WHEN 2 THEN 90 WHEN 3 THEN 180 WHEN 4 THEN 300 WHEN 5 THEN 540
                WHEN 6 THEN 1080 ELSE 90 END AS estimated_minutes,
    p.rows
FROM pairs p LEFT JOIN bands b ON b.canonical_site_id = p.canonical_site_id AND b.price = p.gross_charge
