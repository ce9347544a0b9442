-- One claim per invoice, scheme and ship date.
SELECT strftime(ship_date, '%Y%m') AS period, invoice_id, scheme_code, ship_date,
       min(distributor_id) AS distributor_id, min(branch_id) AS branch_id, min(retailer_id) AS retailer_id,
       min(channel) AS channel, min(scheme_name) AS scheme_name,
       min(scheme_start) AS scheme_start, min(scheme_end) AS scheme_end,
       sum(coalesce(amount, 0))::DECIMAL(18, 6) AS amount, min(received_at) AS received_at, count(*) AS row_count
FROM (SELECT DISTINCT * FROM claims)
WHERE scheme_code IS NOT NULL AND ship_date IS NOT NULL
GROUP BY invoice_id, scheme_code, ship_date
