-- Rows in every delivered table, repeats included.
SELECT 'parktech_payments' AS table_name, count(*) AS row_count FROM parktech_payments
UNION ALL SELECT 'vendpark_payments', count(*) FROM vendpark_payments
UNION ALL SELECT 'easyentry_payments', count(*) FROM easyentry_payments
UNION ALL SELECT 'parktech_payments_v1', count(*) FROM parktech_payments_v1
UNION ALL SELECT 'vendpark_payments_v1', count(*) FROM vendpark_payments_v1
UNION ALL SELECT 'easyentry_payments_v1', count(*) FROM easyentry_payments_v1
UNION ALL SELECT 'site_map', count(*) FROM site_map
UNION ALL SELECT 'tariff_bands', count(*) FROM tariff_bands
UNION ALL SELECT 'discount_schemes', count(*) FROM discount_schemes
UNION ALL SELECT 'processor_routes', count(*) FROM processor_routes
