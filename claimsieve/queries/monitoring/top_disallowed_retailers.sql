-- The ten retailers of each distributor and month that lose the most.
-- uses: consolidate_claims, rate_audit, return_audit
WITH findings AS (
    SELECT period, invoice_id, scheme_code, ship_date, claimed - expected AS misrated, 0 AS clawed_back FROM rate_audit
    UNION ALL
    SELECT period, invoice_id, scheme_code, ship_date, 0, disallowance FROM return_audit
), sums AS (
    SELECT f.period, distributor_id, retailer_id, sum(misrated) AS wrong_rate, sum(clawed_back) AS return_disallowance,
           wrong_rate + return_disallowance AS total
    FROM findings f JOIN consolidate_claims USING (invoice_id, scheme_code, ship_date)
    WHERE distributor_id IS NOT NULL AND retailer_id IS NOT NULL
    GROUP BY f.period, distributor_id, retailer_id
)
SELECT *, (row_number() OVER (PARTITION BY period, distributor_id ORDER BY total DESC, retailer_id))::INT AS place
FROM sums WHERE total > 0 QUALIFY place <= 10
