-- Every claim with its outlet, verdicts, payouts, disallowances and remarks.
-- uses: channel_audit, claim_date_checks, claim_remarks, ledger_claims, rate_audit, release_split, return_audit
SELECT period, invoice_id, scheme_code, ship_date, return_ids, last_return_date, scheme_month, scheme_name,
       distributor_id, branch_id, branch_name, site, retailer_id, retailer_name, channel, sub_channel,
       verdict AS channel_verdict, presence, date_check, amount, first_payout, second_payout,
       coalesce(claimed - expected, 0)::DECIMAL(18, 6) AS wrong_rate,
       if(past_settlement OR ship_date < strptime(period, '%Y%m') - INTERVAL 1 MONTH, 0,
          coalesce(round(disallowance, 2), 0))::DECIMAL(18, 6) AS return_disallowance,
       past_settlement, settlement_disallowance, fortnight_remark, monthly_remark,
       fortnight_flag, monthly_flag, fortnight_rule_remark, monthly_rule_remark
FROM ledger_claims
JOIN claim_date_checks USING (period, invoice_id, scheme_code, ship_date)
JOIN release_split USING (period, invoice_id, scheme_code, ship_date, amount)
JOIN claim_remarks USING (period, invoice_id, scheme_code, ship_date)
LEFT JOIN return_audit USING (period, invoice_id, scheme_code, ship_date)
LEFT JOIN rate_audit USING (period, invoice_id, scheme_code, ship_date)
LEFT JOIN (
    SELECT DISTINCT period, invoice_id, scheme_code, verdict FROM channel_audit
    WHERE verdict = 'CHANNEL/SUB-CHANNEL MISMATCH'
) USING (period, invoice_id, scheme_code)
