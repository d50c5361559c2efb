-- Row count and first and last entry date of the legacy fact.
SELECT count(*) AS rows, min(CAST(entry_timestamp AS DATE)) AS earliest, max(CAST(entry_timestamp AS DATE)) AS latest
FROM legacy_transactions
