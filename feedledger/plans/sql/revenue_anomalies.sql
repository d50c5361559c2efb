-- Each site's takings by day, compared with the same weekday of the eight
-- weeks before, from the fact `transactions`.
WITH daily AS (
    SELECT canonical_site_id, CAST(transaction_time AS DATE) AS day, coalesce(sum(amount_paid), 0) AS revenue
    FROM transactions WHERE canonical_site_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY ALL
),
sites AS (SELECT canonical_site_id, min(day) AS first, (SELECT max(day) FROM daily) AS last FROM daily GROUP BY ALL),
calendar AS (
    SELECT s.canonical_site_id, CAST(s.day AS DATE) AS day, coalesce(d.revenue, 0) AS revenue
    FROM (SELECT canonical_site_id, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS day FROM sites) s
    LEFT JOIN daily d ON d.canonical_site_id = s.canonical_site_id AND d.day = s.day
),
compared AS (
    SELECT c.canonical_site_id, c.day, c.revenue, e.revenue AS earlier,
        median(CAST(e.revenue * 100 AS BIGINT)) OVER (PARTITION BY c.canonical_site_id, c.day) / 100 AS baseline
    FROM calendar c LEFT JOIN calendar e
      ON e.canonical_site_id = c.canonical_site_id AND e.day < c.day AND c.day - e.day <= 56 AND (c.day - e.day) % 7 = 0
),
judged AS (
    SELECT canonical_site_id, day, revenue, count(earlier) AS n, CAST(any_value(baseline) AS DECIMAL(16,4)) AS baseline,
        CAST(median(CAST(abs(earlier - CAST(baseline AS DECIMAL(16,4))) * 10000 AS BIGINT)) / 10000 AS DECIMAL(16,4)) AS spread
    FROM compared GROUP BY canonical_site_id, day, revenue
)
SELECT canonical_site_id, day AS revenue_date, CAST(revenue AS DECIMAL(12,2)) AS revenue,
    CASE WHEN n >= 4 THEN baseline END AS baseline, CASE WHEN n >= 4 THEN spread END AS spread,
    CASE WHEN n >= 4 THEN abs(revenue - baseline) > 5 * spread END AS is_anomaly
FROM judged
