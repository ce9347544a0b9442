-- The clawbacks on first-half claims that no summary deducts.
-- uses: claim_ledger, fortnight_ledger
SELECT period, invoice_id, scheme_code, ship_date, m.distributor_id, m.return_disallowance AS due,
       if(f.fortnight_flag = 'Consider' AND strftime(ship_date, '%Y%m') = period, f.return_disallowance, 0) AS taken,
       (due - taken)::DECIMAL(18, 6) AS missed
FROM claim_ledger m LEFT JOIN fortnight_ledger f USING (period, invoice_id, scheme_code, ship_date)
WHERE m.fortnight_flag = 'Consider' AND day(ship_date) <= 14 AND missed > 0
