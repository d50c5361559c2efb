-- Fact row counts by site type, by site type and payment type, by provider and
-- by acquirer; columns outside a grouping are NULL.
SELECT 'site_type' AS grouping_name, site_type, CAST(NULL AS VARCHAR) AS payment_type,
       CAST(NULL AS VARCHAR) AS provider, CAST(NULL AS VARCHAR) AS acquirer, count(*) AS rows
FROM transactions GROUP BY site_type
UNION ALL
SELECT 'site_type_payment_type', site_type, payment_type, NULL, NULL, count(*) FROM transactions GROUP BY site_type, payment_type
UNION ALL
SELECT 'provider', NULL, NULL, provider, NULL, count(*) FROM transactions GROUP BY provider
UNION ALL
SELECT 'acquirer', NULL, NULL, NULL, acquirer, count(*) FROM transactions GROUP BY acquirer
