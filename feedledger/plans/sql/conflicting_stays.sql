-- Pairs of stays of the fact `transactions` with one plate at two sites at once.
WITH stays AS (
    SELECT upper(regexp_replace(vrm, '\s+', '', 'g')) AS plate, canonical_site_id AS site, entry_timestamp AS entry, exit_timestamp AS exit,
        min(transaction_id) AS id
    FROM transactions
    WHERE vrm IS NOT NULL AND canonical_site_id IS NOT NULL AND exit_timestamp > entry_timestamp
    GROUP BY ALL
)
SELECT a.plate AS vrm, a.site AS site_a, a.entry AS entry_a, a.exit AS exit_a, a.id AS transaction_id_a,
    b.site AS site_b, b.entry AS entry_b, b.exit AS exit_b, b.id AS transaction_id_b,
    CAST(floor((epoch(least(a.exit, b.exit)) - epoch(greatest(a.entry, b.entry))) / 60) AS BIGINT) AS overlap_minutes
FROM stays a JOIN stays b ON a.plate = b.plate AND a.site < b.site AND a.entry < b.exit AND b.entry < a.exit
WHERE a.plate <> ''
