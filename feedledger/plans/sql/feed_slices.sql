-- EasyEntry rows with no entry time (NULL or only spaces), text unchanged.
SELECT id, site_uuid, ticket_number, transaction_time, full_price, charged
FROM easyentry_payments WHERE entry_time IS NULL OR trim(entry_time) = ''
