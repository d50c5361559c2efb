-- Rows each delivered file contributed to each raw feed table, and when.
SELECT 'parktech_payments' AS table_name, _source_file, _ingested_at, count(*) AS rows FROM parktech_payments GROUP BY 2, 3
UNION ALL SELECT 'vendpark_payments', _source_file, _ingested_at, count(*) FROM vendpark_payments GROUP BY 2, 3
UNION ALL SELECT 'easyentry_payments', _source_file, _ingested_at, count(*) FROM easyentry_payments GROUP BY 2, 3
UNION ALL SELECT 'parktech_payments_v1', _source_file, _ingested_at, count(*) FROM parktech_payments_v1 GROUP BY 2, 3
UNION ALL SELECT 'vendpark_payments_v1', _source_file, _ingested_at, count(*) FROM vendpark_payments_v1 GROUP BY 2, 3
UNION ALL SELECT 'easyentry_payments_v1', _source_file, _ingested_at, count(*) FROM easyentry_payments_v1 GROUP BY 2, 3
