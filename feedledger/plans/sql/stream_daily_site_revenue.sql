-- Daily transaction count and paid total per site of the fact `transactions`
-- (what the streamed aggregate holds once every row has arrived).
SELECT CAST(transaction_time AS DATE) AS transaction_date, canonical_site_id, count(transaction_id) AS transaction_count,
    CAST(sum(amount_paid) AS DECIMAL(12,2)) AS total_amount_paid
FROM transactions GROUP BY 1, 2
