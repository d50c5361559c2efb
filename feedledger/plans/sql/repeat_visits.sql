-- Visits of each plate to each site in the fact `transactions`.  A stay opens
-- a visit if no earlier one reaches to within an hour of it.
WITH bands AS (SELECT DISTINCT canonical_site_id, band, max_minutes, price FROM tariff_bands),
distinct_stays AS (
    SELECT upper(regexp_replace(vrm, '\s+', '', 'g')) AS plate, canonical_site_id, entry_timestamp AS entry, exit_timestamp AS exit,
        max(amount_paid) AS payment
    FROM transactions
    WHERE vrm IS NOT NULL AND canonical_site_id IS NOT NULL AND exit_timestamp > entry_timestamp
    GROUP BY ALL
),
stays AS (
    SELECT *, row_number() OVER (ORDER BY plate, canonical_site_id, entry, exit) AS id FROM distinct_stays WHERE plate <> ''
),
openings AS (
    SELECT * FROM stays s WHERE NOT EXISTS (
        SELECT 1 FROM stays e WHERE e.plate = s.plate AND e.canonical_site_id = s.canonical_site_id AND e.id < s.id
          AND e.exit + INTERVAL 60 MINUTE >= s.entry)
),
placed AS (
    SELECT s.*, (SELECT max(o.id) FROM openings o WHERE o.plate = s.plate AND o.canonical_site_id = s.canonical_site_id AND o.id <= s.id) AS visit
    FROM stays s
),
visits AS (
    SELECT plate AS vrm, canonical_site_id, min(entry) AS visit_start, max(exit) AS visit_end, count(*) AS stays,
        CAST(sum(payment) AS DECIMAL(12,2)) AS paid, CAST(floor((epoch(max(exit)) - epoch(min(entry))) / 60) AS BIGINT) AS minutes
    FROM placed GROUP BY plate, canonical_site_id, visit
)
SELECT vrm, canonical_site_id, visit_start, visit_end, stays, paid, CAST(COALESCE(
    (SELECT b.price FROM bands b WHERE b.canonical_site_id = v.canonical_site_id AND b.max_minutes >= v.minutes ORDER BY b.max_minutes LIMIT 1),
    (SELECT b.price FROM bands b WHERE b.canonical_site_id = v.canonical_site_id ORDER BY b.max_minutes DESC LIMIT 1)) AS DECIMAL(12,2)) AS unbroken_price
FROM visits v
