-- Rows and files of the three legacy raw tables and the site map after landing.
SELECT 'raw_parktech_v1' AS table_name, count(*) AS row_count, count(DISTINCT _source_file) AS file_count
FROM parktech_payments_v1
UNION ALL SELECT 'raw_vendpark_v1', count(*), count(DISTINCT _source_file) FROM vendpark_payments_v1
UNION ALL SELECT 'raw_easyentry_v1', count(*), count(DISTINCT _source_file) FROM easyentry_payments_v1
UNION ALL SELECT 'raw_site_map', count(*), 1 FROM site_map
