-- Price periods by site and band of the fact `transactions`.  Two days are in
-- one period if they have the same price and no day between them has another,
-- so the days before with another price number the periods.
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes FROM tariff_bands),
paid AS (
    SELECT t.canonical_site_id, CAST(t.transaction_time AS DATE) AS day, t.gross_charge,
        COALESCE(
            (SELECT b.band FROM bands b WHERE b.canonical_site_id = t.canonical_site_id
               AND b.max_minutes >= t.duration_minutes ORDER BY b.max_minutes LIMIT 1),
            (SELECT b.band FROM bands b WHERE b.canonical_site_id = t.canonical_site_id
               ORDER BY b.max_minutes DESC LIMIT 1)) AS band
    FROM transactions t
    WHERE t.site_type <> 'barrierless' AND t.canonical_site_id IS NOT NULL AND t.duration_minutes IS NOT NULL
      AND t.transaction_time IS NOT NULL AND t.gross_charge > 0
),
amounts AS (
    SELECT canonical_site_id, band, day, gross_charge, count(*) AS seen,
        row_number() OVER (PARTITION BY canonical_site_id, band, day ORDER BY count(*) DESC, gross_charge) AS place
    FROM paid WHERE band IS NOT NULL GROUP BY canonical_site_id, band, day, gross_charge
),
days AS (SELECT canonical_site_id, band, day, gross_charge AS price FROM amounts WHERE place = 1),
placed AS (
    SELECT d.*, (SELECT count(*) FROM days e WHERE e.canonical_site_id = d.canonical_site_id AND e.band = d.band
                   AND e.day < d.day AND e.price <> d.price) AS others_before
    FROM days d
)
SELECT p.canonical_site_id, p.band, min(p.day) AS valid_from, max(p.day) AS valid_to, p.price,
    CAST(sum(a.seen) AS BIGINT) AS payments,
    CAST(coalesce(sum(a.seen) FILTER (WHERE a.gross_charge <> p.price), 0) AS BIGINT) AS other_price
FROM placed p JOIN amounts a USING (canonical_site_id, band, day)
GROUP BY p.canonical_site_id, p.band, p.price, p.others_before
