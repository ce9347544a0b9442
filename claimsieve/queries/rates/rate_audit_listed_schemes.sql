-- The rate audit in which the second-half claims of the codes that end in _MRI are disallowed in full.
-- uses: expected_discount, rate_audit
SELECT * FROM rate_audit WHERE NOT ends_with(scheme_code, '_MRI')
UNION ALL
SELECT period, invoice_id, scheme_code, ship_date, if(scheme_code ILIKE 'LFG%', claimed, 0), claimed,
       if(scheme_code ILIKE 'LFG%', 0, abs(expected - claimed))::DECIMAL(18, 6),
       if(capped, 'Slab max limit applied', 'NA')
FROM expected_discount
WHERE ends_with(scheme_code, '_MRI') AND day(ship_date) > 14
