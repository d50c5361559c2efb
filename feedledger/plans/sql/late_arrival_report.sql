-- Days from payment (parsed payment time, UTC date) to arrival (load date).
WITH lags AS (
    SELECT 'PARKTECH' AS provider, CAST(_ingested_at AS DATE) AS arrived,
        CAST(CASE WHEN regexp_full_match(transaction_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS paid
    FROM parktech_payments
    UNION ALL
    SELECT 'VENDPARK', CAST(_ingested_at AS DATE),
        CAST(CASE WHEN regexp_full_match(transaction_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(transaction_time, '%d/%m/%Y %H:%M') END AS DATE)
    FROM vendpark_payments
    UNION ALL
    SELECT 'EASYENTRY', CAST(_ingested_at AS DATE),
        CAST(CASE WHEN regexp_full_match(transaction_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
             THEN try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%SZ') END AS DATE)
    FROM easyentry_payments
)
SELECT provider, CAST(date_diff('day', paid, arrived) AS INTEGER) AS lag_days, count(*) AS rows
FROM lags GROUP BY 1, 2
