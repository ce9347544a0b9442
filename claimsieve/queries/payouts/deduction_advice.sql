-- What each payout withholds from each claim, and why.
-- uses: itemised_fortnight_ledger, itemised_ledger, mid_month_rate_audit, rate_audit
-- uses: scheme_summary_fortnight, scheme_summary_monthly
WITH entries AS (
    SELECT *, 'fortnight' AS cycle, first_payout AS payout, true AS charged, return_cm AS this_month, 0 AS last_month
    FROM itemised_fortnight_ledger WHERE shipped_now AND fortnight_flag = 'Consider'
    UNION ALL
    SELECT * EXCLUDE (both_months), 'monthly', second_payout, late,
           if(both_months, return_disallowance, return_cm), if(both_months, return_disallowance, return_pm)
    FROM (SELECT *, fortnight_flag = 'Consider' AND day(ship_date) > 14 AS both_months FROM itemised_ledger)
    WHERE 'Consider' IN (fortnight_flag, monthly_flag)
), schemes AS (
    SELECT cycle, [period, distributor_id, site, scheme_code, scheme_name] AS summary_row, not_approved, status
    FROM (SELECT *, 'fortnight' AS cycle FROM scheme_summary_fortnight
          UNION ALL SELECT *, 'monthly' FROM scheme_summary_monthly)
), rates AS (
    SELECT *, 'fortnight' AS cycle FROM mid_month_rate_audit UNION ALL SELECT *, 'monthly' FROM rate_audit
), items AS (
    SELECT e.*, unnest([
        {cause: 'not_approved', due: not_approved > 0, deducted: payout, why: status},
        {cause: 'wrong_rate', due: charged AND known, deducted: wrong_rate, why: reason},
        {cause: 'free_goods', due: charged AND known, deducted: free_goods, why: NULL},
        {cause: 'wrong_channel', due: charged AND known, deducted: wrong_channel, why: NULL},
        {cause: 'wrong_date', due: charged AND known, deducted: wrong_date, why: NULL},
        {cause: 'settlement', due: charged AND known, deducted: settlement, why: NULL},
        {cause: 'return_cm', due: charged, deducted: this_month, why: return_ids},
        {cause: 'return_pm', due: charged, deducted: last_month, why: return_ids}], recursive := true)
    FROM (SELECT *, presence = 'Present in CS / Mapping' AS known FROM entries) e
    LEFT JOIN rates USING (cycle, period, invoice_id, scheme_code, ship_date)
    JOIN schemes s ON s.cycle = e.cycle
     AND summary_row IS NOT DISTINCT FROM [e.period, distributor_id, site, e.scheme_code, scheme_name]
)
SELECT period, cycle, invoice_id, scheme_code, ship_date, cause, distributor_id, site, retailer_id, amount, deducted,
       why AS reason
FROM items WHERE due AND deducted <> 0
