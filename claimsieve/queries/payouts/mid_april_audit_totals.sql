-- The control totals of the audits and the ledger at the mid-month close of April 2024.
-- mid-month of: april_audit_totals
SELECT * FROM april_audit_totals
