-- Per site, deduplicated ParkTech rows whose gross is not a decimal, and the
-- feed's own paid amounts that cleansing discards.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY CASE WHEN regexp_full_match(entry_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                      THEN try_strptime(entry_timestamp, '%Y-%m-%dT%H:%M:%SZ') END ASC NULLS LAST,
                 _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST,
                 site_id ASC NULLS LAST, site_name ASC NULLS LAST, vrm ASC NULLS LAST,
                 entry_timestamp ASC NULLS LAST, exit_timestamp ASC NULLS LAST, transaction_time ASC NULLS LAST,
                 duration_minutes ASC NULLS LAST, payment_method ASC NULLS LAST, card_scheme ASC NULLS LAST,
                 gross_charge ASC NULLS LAST, discount_code ASC NULLS LAST, product_id ASC NULLS LAST,
                 discount_amount ASC NULLS LAST, discounted_charge ASC NULLS LAST, vat_rate ASC NULLS LAST,
                 vat_amount ASC NULLS LAST, amount_paid ASC NULLS LAST, psp ASC NULLS LAST,
                 acquirer ASC NULLS LAST, psp_reference ASC NULLS LAST) AS rn
    FROM parktech_payments
)
SELECT s.canonical_site_id, count(*) AS rows_nulled,
    CAST(sum(TRY_CAST(r.amount_paid AS DECIMAL(12,2))) AS DECIMAL(12,2)) AS feed_amount_paid
FROM ranked r
LEFT JOIN (SELECT canonical_site_id, parktech_id FROM site_map WHERE parktech_id IS NOT NULL) s
  ON s.parktech_id = r.site_id
WHERE (r.transaction_id IS NULL OR r.rn = 1) AND TRY_CAST(r.gross_charge AS DECIMAL(12,2)) IS NULL
GROUP BY s.canonical_site_id
