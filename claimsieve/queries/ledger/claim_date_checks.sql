-- Each ledger claim against the approved dates and the settlement date.
-- uses: ledger_claims, repair_sheet_dates, return_audit
WITH latest AS (
    SELECT * FROM repair_sheet_dates
    QUALIFY row_number() OVER (
        PARTITION BY sheet, period, scheme_code ORDER BY end_date DESC NULLS LAST, start_date DESC NULLS LAST) = 1
)
SELECT period, invoice_id, scheme_code, ship_date,
       if(p.sheet IS NOT NULL OR s.sheet IS NOT NULL OR scheme_code IN (SELECT scheme_code FROM scheme_mapping),
          'Present in CS / Mapping', 'Not Present In CS / Mapping') AS presence,
       CASE WHEN amount > 0 THEN CASE
           WHEN scheme_start = p.start_date AND scheme_end = p.end_date THEN 'Match'
           WHEN scheme_start = s.start_date AND scheme_end = s.end_date THEN 'Match'
           WHEN p.end_date <> scheme_end AND s.end_date <> scheme_end
               THEN if(invoice_date <= t.end_date + 2, 'Match', 'Mismatch') END END AS date_check,
       coalesce(amount > 0 AND ship_date > t.end_date, false) AS past_settlement,
       if(past_settlement, amount + coalesce(reversed, 0), 0)::DECIMAL(18, 6) AS settlement_disallowance
FROM ledger_claims
LEFT JOIN (FROM latest WHERE sheet = 'primary') p USING (period, scheme_code)
LEFT JOIN (FROM latest WHERE sheet = 'secondary') s USING (period, scheme_code)
LEFT JOIN (FROM latest WHERE sheet = 'settlement') t USING (period, scheme_code)
LEFT JOIN return_audit USING (period, invoice_id, scheme_code, ship_date)
