-- Legacy fact row counts by provider, by acquirer and by vehicle type.
SELECT 'provider' AS grouping_name, provider, CAST(NULL AS VARCHAR) AS acquirer, CAST(NULL AS VARCHAR) AS vehicle_type,
    count(*) AS rows
FROM legacy_transactions GROUP BY provider
UNION ALL SELECT 'acquirer', NULL, acquirer, NULL, count(*) FROM legacy_transactions GROUP BY acquirer
UNION ALL SELECT 'vehicle_type', NULL, NULL, vehicle_type, count(*) FROM legacy_transactions GROUP BY vehicle_type
