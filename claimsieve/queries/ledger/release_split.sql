-- The payout that each ledger claim belongs to.
-- uses: classify_schemes, ledger_claims, resolve_release_rules
WITH flagged AS (
    SELECT period, invoice_id, scheme_code, ship_date, amount, scheme_class IS NOT NULL AS deferred,
           replace(scheme_class, 'Laundry Scheme', 'Laundry Plan') AS label,
           if(deferred, 'Not Consider', r.fortnight_flag) AS fortnight_flag,
           if(deferred, 'Consider', r.monthly_flag) AS monthly_flag,
           if(deferred, 'Not Consider - ' || label, r.fortnight_rule_remark) AS fortnight_rule_remark,
           if(deferred, label, r.monthly_rule_remark) AS monthly_rule_remark,
           strftime(ship_date, '%Y%m') = period AS shipped_now
    FROM ledger_claims
    LEFT JOIN resolve_release_rules r USING (period, scheme_code)
    LEFT JOIN classify_schemes USING (period, scheme_code)
)
SELECT period, invoice_id, scheme_code, ship_date, amount, deferred,
       coalesce((fortnight_flag = 'Not Consider' AND monthly_flag = 'Consider')
           OR (fortnight_flag = 'Consider' AND day(ship_date) > 14), false) AS late,
       fortnight_flag, monthly_flag, fortnight_rule_remark, monthly_rule_remark,
       if(shipped_now AND fortnight_flag = 'Consider' AND day(ship_date) <= 14, amount, 0) AS first_payout,
       if(shipped_now AND late, amount, 0) AS second_payout
FROM flagged
