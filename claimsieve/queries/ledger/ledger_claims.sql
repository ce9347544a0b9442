-- The claims of each month's ledger, with their outlet and invoice header.
-- uses: audited_claims, consolidate_claims, cycle, return_audit
WITH members AS (
    SELECT period, invoice_id, scheme_code, ship_date FROM audited_claims
    UNION SELECT period, invoice_id, scheme_code, ship_date FROM return_audit
), entries AS (
    SELECT m.period, c.* EXCLUDE (period)
    FROM members m JOIN consolidate_claims c USING (invoice_id, scheme_code, ship_date)
), outlets AS (
    SELECT * FROM retailers
    QUALIFY row_number() OVER (
        PARTITION BY period, retailer_id
        ORDER BY branch_id NULLS FIRST, retailer_name NULLS FIRST, branch_name NULLS FIRST) = 1
), sites AS (
    SELECT branch_id, min(upper(trim(site, ' '))) AS site FROM branches GROUP BY branch_id
), headers AS (
    SELECT e.period, invoice_id, retailer_id, min(invoice_date) AS invoice_date, min(txn_customer_type) AS sub_channel,
           min(l.channel) AS channel
    FROM entries e JOIN invoice_lines l USING (invoice_id, retailer_id)
    JOIN cycle ON cycle.last_day = 31 OR invoice_date < strptime(e.period, '%Y%m')::DATE + cycle.last_day
    GROUP BY ALL
)
SELECT period, invoice_id, scheme_code, ship_date, distributor_id, retailer_id, retailer_name, o.branch_id, branch_name,
       site, coalesce(e.channel, h.channel) AS channel, sub_channel, invoice_date, left(scheme_name, 6) AS scheme_month,
       scheme_name, scheme_start, scheme_end, amount
FROM entries e
LEFT JOIN headers h USING (period, invoice_id, retailer_id)
LEFT JOIN outlets o USING (period, retailer_id)
LEFT JOIN sites s ON s.branch_id = o.branch_id
