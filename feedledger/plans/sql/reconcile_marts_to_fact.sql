-- Per provider, fact totals beside the totals of the daily site mart built
-- from the same fact `transactions`.
WITH mart AS (
    SELECT provider, count(transaction_id) AS n, CAST(sum(gross_charge) AS DECIMAL(12,2)) AS g,
        CAST(sum(vat_amount) AS DECIMAL(12,2)) AS v, CAST(sum(amount_paid) AS DECIMAL(12,2)) AS p
    FROM transactions
    GROUP BY CAST(transaction_time AS DATE), canonical_site_id, site_name, city, capacity, site_type, provider
),
m AS (SELECT provider, sum(n) AS n, sum(g) AS g, sum(v) AS v, sum(p) AS p FROM mart GROUP BY provider),
f AS (
    SELECT provider, count(transaction_id) AS n, sum(gross_charge) AS g, sum(vat_amount) AS v, sum(amount_paid) AS p
    FROM transactions GROUP BY provider
),
both_sides AS (
    SELECT f.provider, 'transaction_count' AS measure, CAST(f.n AS DECIMAL(20,2)) AS fact_value,
        CAST(m.n AS DECIMAL(20,2)) AS mart_value FROM f JOIN m USING (provider)
    UNION ALL SELECT f.provider, 'gross', CAST(f.g AS DECIMAL(20,2)), CAST(m.g AS DECIMAL(20,2)) FROM f JOIN m USING (provider)
    UNION ALL SELECT f.provider, 'vat', CAST(f.v AS DECIMAL(20,2)), CAST(m.v AS DECIMAL(20,2)) FROM f JOIN m USING (provider)
    UNION ALL SELECT f.provider, 'paid', CAST(f.p AS DECIMAL(20,2)), CAST(m.p AS DECIMAL(20,2)) FROM f JOIN m USING (provider)
)
SELECT provider, measure, fact_value, mart_value, CAST(mart_value - fact_value AS DECIMAL(20,2)) AS difference
FROM both_sides
