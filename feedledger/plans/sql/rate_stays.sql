-- Band and price of each distinct measured (site, duration) of the fact
-- `transactions`: the first band whose maximum covers the stay, else the
-- site's longest band.
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands),
stays AS (
    SELECT DISTINCT canonical_site_id, duration_minutes FROM transactions
    WHERE canonical_site_id IS NOT NULL AND duration_minutes IS NOT NULL
)
SELECT s.canonical_site_id, s.duration_minutes,
    COALESCE(
        (SELECT b.band FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
           AND b.max_minutes >= s.duration_minutes ORDER BY b.max_minutes LIMIT 1),
        (SELECT b.band FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
           ORDER BY b.max_minutes DESC LIMIT 1)) AS band,
    COALESCE(
        (SELECT b.price FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
           AND b.max_minutes >= s.duration_minutes ORDER BY b.max_minutes LIMIT 1),
        (SELECT b.price FROM bands b WHERE b.canonical_site_id = s.canonical_site_id
           ORDER BY b.max_minutes DESC LIMIT 1)) AS price
FROM stays s
