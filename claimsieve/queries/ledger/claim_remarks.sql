-- The remarks of each ledger claim in the two payouts.
-- uses: claim_date_checks, rate_audit, release_split, return_audit
WITH facts AS (
    SELECT s.*, past_settlement, coalesce(round(disallowance, 2) <> 0, false) AS returned,
           coalesce(claimed <> expected, false) AS misrated, strftime(ship_date, '%Y%m') = period AS shipped_now,
           fortnight_flag = 'Consider' AS mid_month, mid_month OR monthly_flag = 'Consider' AS released
    FROM release_split s
    JOIN claim_date_checks USING (period, invoice_id, scheme_code, ship_date)
    LEFT JOIN return_audit USING (period, invoice_id, scheme_code, ship_date)
    LEFT JOIN rate_audit USING (period, invoice_id, scheme_code, ship_date)
)
SELECT period, invoice_id, scheme_code, ship_date,
       CASE WHEN deferred THEN fortnight_rule_remark
            WHEN scheme_code ILIKE 'LFG%' THEN 'Free Goods'
            WHEN shipped_now AND fortnight_flag = 'Not Consider' THEN fortnight_rule_remark
            WHEN shipped_now AND amount < 0 AND mid_month THEN 'Negative Claim'
            WHEN mid_month AND returned AND misrated THEN 'Sales return excluding partial return/ Wrong_Rate'
            WHEN mid_month AND returned THEN 'Sales return excluding partial return'
            WHEN mid_month AND misrated THEN 'Wrong Rate'
            WHEN mid_month AND shipped_now THEN 'Verified'
            ELSE '#N/A' END AS fortnight_remark,
       CASE WHEN past_settlement THEN 'Settlement check Disallowance'
            WHEN deferred THEN monthly_rule_remark
            WHEN scheme_code ILIKE 'LFG%' THEN 'Free Goods'
            WHEN shipped_now AND monthly_flag = 'Not Consider' THEN monthly_rule_remark
            WHEN shipped_now AND amount < 0 AND late THEN 'Negative Claim'
            WHEN released AND returned AND misrated THEN 'Sales return excluding partial return/ Wrong_Rate'
            WHEN released AND returned THEN 'Sales return excluding partial return'
            WHEN released AND misrated THEN 'Wrong Rate'
            WHEN released AND shipped_now THEN 'Verified'
            ELSE '#N/A' END AS monthly_remark
FROM facts
