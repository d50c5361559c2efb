-- Payments of the fact `transactions` at time-limited sites made outside
-- open_hour <= hour < close_hour (UTC hour of the payment).
WITH hours AS (
    SELECT canonical_site_id,
        CASE WHEN regexp_full_match(trim(open_hour), '[+-]?\d+') THEN CAST(trim(open_hour) AS INTEGER) END AS open_hour,
        CASE WHEN regexp_full_match(trim(close_hour), '[+-]?\d+') THEN CAST(trim(close_hour) AS INTEGER) END AS close_hour
    FROM site_map
)
SELECT t.transaction_id, t.canonical_site_id, t.transaction_time, CAST(hour(t.transaction_time) AS INTEGER) AS payment_hour,
    h.open_hour, h.close_hour
FROM transactions t JOIN hours h ON h.canonical_site_id = t.canonical_site_id
WHERE h.open_hour IS NOT NULL AND h.close_hour IS NOT NULL AND t.transaction_time IS NOT NULL
  AND NOT (h.open_hour <= hour(t.transaction_time) AND hour(t.transaction_time) < h.close_hour)
