-- Lines written per delivered file name for each current feed.
SELECT 'parktech_payments' AS table_name, _source_file AS file_name, count(*) AS line_count
FROM parktech_payments GROUP BY _source_file
UNION ALL SELECT 'vendpark_payments', _source_file, count(*) FROM vendpark_payments GROUP BY _source_file
UNION ALL SELECT 'easyentry_payments', _source_file, count(*) FROM easyentry_payments GROUP BY _source_file
