-- How each provider's time columns parse under the declared pattern.
WITH cells AS (
    SELECT 'PARKTECH' AS provider, 'entry_timestamp' AS column_name, entry_timestamp AS txt, 'iso' AS kind FROM parktech_payments
    UNION ALL SELECT 'PARKTECH', 'exit_timestamp', exit_timestamp, 'iso' FROM parktech_payments
    UNION ALL SELECT 'PARKTECH', 'transaction_time', transaction_time, 'iso' FROM parktech_payments
    UNION ALL SELECT 'VENDPARK', 'arrival', arrival, 'uk' FROM vendpark_payments
    UNION ALL SELECT 'VENDPARK', 'departure', departure, 'uk' FROM vendpark_payments
    UNION ALL SELECT 'VENDPARK', 'transaction_time', transaction_time, 'uk' FROM vendpark_payments
    UNION ALL SELECT 'EASYENTRY', 'entry_time', entry_time, 'iso' FROM easyentry_payments
    UNION ALL SELECT 'EASYENTRY', 'exit_time', exit_time, 'iso' FROM easyentry_payments
    UNION ALL SELECT 'EASYENTRY', 'transaction_time', transaction_time, 'iso' FROM easyentry_payments
),
parsed AS (
    SELECT provider, column_name, txt,
        CASE WHEN kind = 'iso' AND regexp_full_match(txt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                 THEN try_strptime(txt, '%Y-%m-%dT%H:%M:%SZ')
             WHEN kind = 'uk' AND regexp_full_match(txt, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                 THEN try_strptime(txt, '%d/%m/%Y %H:%M') END AS ts
    FROM cells
)
SELECT provider, column_name, count(*) AS rows,
    count(*) FILTER (WHERE txt IS NULL) AS null_values,
    count(ts) AS parsed,
    count(*) FILTER (WHERE txt IS NOT NULL AND ts IS NULL) AS unparseable,
    min(ts) AS earliest, max(ts) AS latest
FROM parsed GROUP BY provider, column_name
