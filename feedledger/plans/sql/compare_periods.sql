-- Each site's gross and net in February and March 2026, for sites in both.
WITH monthly AS (
    SELECT strftime(CAST(transaction_time AS DATE), '%Y-%m') AS month_label, canonical_site_id, site_name, city,
        capacity, site_type, provider, CAST(sum(gross_charge) AS DECIMAL(12,2)) AS gross,
        CAST(sum(net_amount_paid) AS DECIMAL(12,2)) AS net
    FROM transactions WHERE canonical_site_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT o.canonical_site_id, o.site_name, b.gross AS base_gross, o.gross AS other_gross,
    CAST(o.gross - b.gross AS DECIMAL(12,2)) AS gross_change, b.net AS base_net, o.net AS other_net
FROM monthly b JOIN monthly o ON o.canonical_site_id = b.canonical_site_id
WHERE b.month_label = '2026-02' AND o.month_label = '2026-03'
