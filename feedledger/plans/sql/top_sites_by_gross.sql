-- The five sites with the largest gross in each payment month (ties to the
-- smaller site id), from the fact `transactions`.
WITH monthly AS (
    SELECT strftime(CAST(transaction_time AS DATE), '%Y-%m') AS month_label, canonical_site_id, site_name, city,
        capacity, site_type, provider, CAST(sum(gross_charge) AS DECIMAL(12,2)) AS total_gross_charge,
        count(transaction_id) AS total_transactions
    FROM transactions GROUP BY 1, 2, 3, 4, 5, 6, 7
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_label ORDER BY total_gross_charge DESC, canonical_site_id) AS rank
    FROM monthly WHERE canonical_site_id IS NOT NULL AND total_gross_charge IS NOT NULL
)
SELECT month_label, CAST(rank AS INTEGER) AS rank, canonical_site_id, site_name, total_gross_charge, total_transactions
FROM ranked WHERE rank <= 5
