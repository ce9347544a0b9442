-- The control totals after the mid-month close of April 2024.
-- uses: mid_april_audit_totals, mid_april_summary_totals
SELECT * FROM mid_april_audit_totals UNION ALL SELECT * FROM mid_april_summary_totals
