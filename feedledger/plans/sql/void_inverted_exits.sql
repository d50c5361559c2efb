-- VendPark rows whose departure parses to a time before their arrival.
WITH parsed AS (
    SELECT txn_ref, stay_minutes,
           CASE WHEN regexp_full_match(arrival, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(arrival, '%d/%m/%Y %H:%M') END AS entry_ts,
           CASE WHEN regexp_full_match(departure, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(departure, '%d/%m/%Y %H:%M') END AS exit_ts
    FROM vendpark_payments
)
SELECT txn_ref AS transaction_id, entry_ts AS entry_timestamp, exit_ts AS voided_exit, stay_minutes
FROM parsed
WHERE exit_ts < entry_ts
