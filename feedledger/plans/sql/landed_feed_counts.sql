-- Rows and delivered files of each current raw feed table once every file
-- has landed.
SELECT 'raw_parktech' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count FROM parktech_payments
UNION ALL SELECT 'raw_vendpark', count(*), count(DISTINCT _source_file) FROM vendpark_payments
UNION ALL SELECT 'raw_easyentry', count(*), count(DISTINCT _source_file) FROM easyentry_payments
