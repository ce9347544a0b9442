-- The claim rows that fail a mandatory check.
SELECT invoice_id, scheme_code, ship_date, distributor_id, amount, received_at,
       concat_ws(',',
           CASE WHEN coalesce(trim(scheme_code, ' '), '') = '' THEN 'no_scheme_code' END,
           CASE WHEN amount IS NULL THEN 'no_amount' END,
           CASE WHEN ship_date IS NULL THEN 'no_ship_date' END,
           CASE WHEN NOT known THEN 'unknown_distributor' END) AS problems
FROM (SELECT *, EXISTS (FROM branches b WHERE b.distributor_id = c.distributor_id) AS known FROM claims c)
WHERE problems <> ''
