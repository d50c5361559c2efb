-- Minutes bought per prepaid (site, price) of EasyEntry rows of the fact
-- `transactions`: the band priced exactly at the gross, barrierless sites only.
WITH bands AS (
    SELECT canonical_site_id, price, min(max_minutes) AS minutes
    FROM (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands)
    GROUP BY canonical_site_id, price
),
pairs AS (
    SELECT canonical_site_id, gross_charge, site_type, count(*) AS rows FROM transactions
    WHERE provider = 'EASYENTRY' AND canonical_site_id IS NOT NULL AND gross_charge IS NOT NULL
    GROUP BY canonical_site_id, gross_charge, site_type
)
SELECT p.canonical_site_id, p.gross_charge,
    CASE WHEN p.site_type = 'barrierless' THEN b.minutes END AS paid_duration_minutes, p.rows
FROM pairs p LEFT JOIN bands b ON b.canonical_site_id = p.canonical_site_id AND b.price = p.gross_charge
