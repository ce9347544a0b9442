-- The ledger with each row's timing, brand type and disallowance components.
-- uses: claim_ledger, release_split, resolve_release_rules
SELECT l.*, late, brand_type, strftime(ship_date, '%Y%m') = period AS shipped_now,
       if(starts_with(scheme_code, 'LFG') AND shipped_now, l.amount, 0) AS free_goods,
       if(channel_verdict IS NOT NULL AND l.amount >= 0 AND NOT regexp_matches(scheme_code, '^(LFG|LTR....E)'),
          l.amount, 0) AS wrong_channel,
       if(date_check = 'Mismatch', l.amount, 0) AS wrong_date, settlement_disallowance AS settlement,
       if(shipped_now, return_disallowance, 0) AS return_cm,
       if(strftime(ship_date + INTERVAL 1 MONTH, '%Y%m') = period, return_disallowance, 0) AS return_pm
FROM claim_ledger l
JOIN release_split USING (period, invoice_id, scheme_code, ship_date)
LEFT JOIN resolve_release_rules USING (period, scheme_code)
