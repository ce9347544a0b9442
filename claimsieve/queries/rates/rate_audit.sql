-- The claims made at a wrong rate.
-- uses: expected_discount
SELECT period, invoice_id, scheme_code, ship_date,
       if(scheme_code ILIKE 'LFG%', claimed, e.expected) AS expected, claimed,
       if(scheme_code ILIKE 'LFG%', 0, abs(e.expected - claimed))::DECIMAL(18, 6) AS difference,
       CASE WHEN over_limit THEN 'Retailer Apply count issue' WHEN groups_missing THEN 'All groups not satisfied'
            WHEN capped THEN 'Slab max limit applied' ELSE 'NA' END AS reason
FROM expected_discount e
WHERE abs(e.expected - claimed) > 0.2
