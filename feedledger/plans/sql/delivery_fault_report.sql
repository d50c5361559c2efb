-- Faulty rows of every delivered file, by fault.
WITH sites AS (SELECT * FROM site_map),
parktech AS (
    SELECT r.*, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY CASE WHEN regexp_full_match(entry_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                      THEN try_strptime(entry_timestamp, '%Y-%m-%dT%H:%M:%SZ') END ASC NULLS LAST,
                 _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST) AS place
    FROM parktech_payments r
),
rows AS (
    SELECT 'PARKTECH' AS provider, _source_file, unnest([
        {'fault': 'missing_gross', 'faulty': TRY_CAST(gross_charge AS DECIMAL(12,2)) IS NULL},
        {'fault': 'unknown_method', 'faulty': upper(trim(payment_method)) = 'UNKNOWN'},
        {'fault': 'repeated_id', 'faulty': transaction_id IS NOT NULL AND place > 1},
        {'fault': 'unknown_site', 'faulty': NOT EXISTS (SELECT 1 FROM sites WHERE parktech_id = site_id)},
        {'fault': 'bad_time', 'faulty': len(list_filter([entry_timestamp, exit_timestamp, transaction_time], lambda t: t IS NOT NULL
            AND NOT (regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))) > 0}]) AS f
    FROM parktech
    UNION ALL
    SELECT 'VENDPARK', _source_file, unnest([
        {'fault': 'method_format', 'faulty': payment_type <> upper(regexp_replace(trim(payment_type), '\s+', '_', 'g'))},
        {'fault': 'exit_before_entry', 'faulty': try_strptime(departure, '%d/%m/%Y %H:%M') < try_strptime(arrival, '%d/%m/%Y %H:%M')
            AND regexp_full_match(arrival, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND regexp_full_match(departure, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')},
        {'fault': 'missing_stay', 'faulty': stay_minutes IS NULL},
        {'fault': 'unknown_site', 'faulty': NOT EXISTS (SELECT 1 FROM sites WHERE vendpark_slug = car_park_slug)},
        {'fault': 'bad_time', 'faulty': len(list_filter([arrival, departure, transaction_time], lambda t: t IS NOT NULL
            AND NOT (regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') AND try_strptime(t, '%d/%m/%Y %H:%M') IS NOT NULL))) > 0}])
    FROM vendpark_payments
    UNION ALL
    SELECT 'EASYENTRY', _source_file, unnest([
        {'fault': 'missing_exit', 'faulty': exit_time IS NULL
            AND EXISTS (SELECT 1 FROM sites WHERE easyentry_uuid = site_uuid AND site_type <> 'barrierless')},
        {'fault': 'negative_duration', 'faulty': regexp_full_match(trim(duration_mins), '-\d+') AND TRY_CAST(trim(duration_mins) AS INTEGER) < 0},
        {'fault': 'unknown_site', 'faulty': NOT EXISTS (SELECT 1 FROM sites WHERE easyentry_uuid = site_uuid)},
        {'fault': 'bad_time', 'faulty': len(list_filter([entry_time, exit_time, transaction_time], lambda t: t IS NOT NULL
            AND NOT (regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))) > 0}])
    FROM easyentry_payments
)
SELECT provider, _source_file, f.fault AS fault, count(*) AS feed_rows, count(*) FILTER (WHERE f.faulty) AS faulty_rows
FROM rows GROUP BY provider, _source_file, f.fault
