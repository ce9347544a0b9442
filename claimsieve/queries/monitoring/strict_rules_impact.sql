-- What more the all-groups rule and the variety rule would disallow.
-- uses: expected_discount, rate_audit, return_audit, variety_check
WITH compared AS (
    SELECT period, invoice_id, scheme_code, ship_date, 'all_groups' AS rule,
           coalesce(a.claimed - a.expected, 0)::DECIMAL(18, 6) AS current_amount,
           if(abs(e.claimed) > 0.2, e.claimed, 0) AS strict_amount
    FROM expected_discount e LEFT JOIN rate_audit a USING (period, invoice_id, scheme_code, ship_date)
    WHERE groups_missing AND scheme_code NOT ILIKE 'LFG%'
    UNION ALL
    SELECT period, invoice_id, scheme_code, ship_date, 'variety', disallowance,
           greatest(original_amount + reversed, 0)::DECIMAL(18, 6)
    FROM return_audit
    SEMI JOIN (FROM variety_check WHERE NOT claim_passes) USING (period, invoice_id, scheme_code, ship_date)
)
SELECT *, (strict_amount - current_amount)::DECIMAL(18, 6) AS extra FROM compared WHERE strict_amount <> current_amount
