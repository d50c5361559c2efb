-- Counts the stays that cover each moment at which the number can be highest:
-- midnight and every entry.
WITH stays AS (
  SELECT DISTINCT provider, transaction_id, canonical_site_id, entry_timestamp, exit_timestamp, capacity,
         CASE WHEN transaction_id IS NULL THEN row_number() OVER () END AS alone
  FROM transactions
  WHERE canonical_site_id IS NOT NULL AND exit_timestamp > entry_timestamp
), moments AS (
  SELECT canonical_site_id, capacity, CAST(entry_timestamp AS DATE) AS day, entry_timestamp AS moment FROM stays
  UNION
  SELECT canonical_site_id, capacity, CAST(entry_timestamp AS DATE), date_trunc('day', entry_timestamp) FROM stays
), present AS (
  SELECT m.canonical_site_id, m.capacity, m.day, m.moment, count(s.canonical_site_id) AS vehicles
  FROM moments m LEFT JOIN stays s
    ON s.canonical_site_id = m.canonical_site_id AND s.entry_timestamp <= m.moment AND m.moment < s.exit_timestamp
  GROUP BY ALL
)
SELECT day AS occupancy_date, canonical_site_id, max(vehicles) AS peak_vehicles,
       arg_max(moment, (vehicles, -epoch_us(moment))) AS peak_at, capacity,
       CAST(CASE WHEN capacity <> 0 THEN ((max(vehicles) * 2000 + capacity) // (2 * capacity)) / 10 END AS DECIMAL(10,1)) AS peak_pct
FROM present
GROUP BY day, canonical_site_id, capacity
