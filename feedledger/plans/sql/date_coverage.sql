-- Row count and first and last payment date of the fact `transactions`.
SELECT count(*) AS rows, min(CAST(transaction_time AS DATE)) AS earliest, max(CAST(transaction_time AS DATE)) AS latest
FROM transactions
