-- The five legacy sites with the most revenue in each entry month.
WITH monthly AS (
    SELECT strftime(CAST(entry_timestamp AS DATE), '%Y-%m') AS month_label, canonical_site_id, site_name, city,
        capacity, provider, CAST(sum(charge_amount) AS DECIMAL(12,2)) AS total_revenue,
        count(transaction_id) AS total_transactions
    FROM legacy_transactions GROUP BY 1, 2, 3, 4, 5, 6
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_label ORDER BY total_revenue DESC, canonical_site_id) AS rank
    FROM monthly WHERE canonical_site_id IS NOT NULL AND total_revenue IS NOT NULL
)
SELECT month_label, CAST(rank AS INTEGER) AS rank, canonical_site_id, site_name, total_revenue, total_transactions
FROM ranked WHERE rank <= 5
