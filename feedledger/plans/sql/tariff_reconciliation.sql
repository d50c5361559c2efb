-- Measured stays' gross charge of the fact `transactions` against the site
-- tariff, per provider and site (sites that are not barrierless).
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands),
checked AS (
    SELECT t.provider, t.canonical_site_id, t.gross_charge,
        COALESCE(
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = t.canonical_site_id
               AND b.max_minutes >= t.duration_minutes ORDER BY b.max_minutes LIMIT 1),
            (SELECT b.price FROM bands b WHERE b.canonical_site_id = t.canonical_site_id
               ORDER BY b.max_minutes DESC LIMIT 1)) AS tariff
    FROM transactions t
    WHERE t.site_type <> 'barrierless' AND t.canonical_site_id IS NOT NULL
      AND t.duration_minutes IS NOT NULL AND t.gross_charge IS NOT NULL
)
SELECT provider, canonical_site_id, count(*) AS rows_checked,
    count(*) FILTER (WHERE gross_charge <> tariff) AS rows_mismatched,
    CAST(sum(gross_charge - tariff) AS DECIMAL(12,2)) AS gross_difference
FROM checked GROUP BY provider, canonical_site_id
