-- The return audit of April 2024, which does not depend on where the goods of its invoices are kept.
-- uses: return_audit
SELECT * FROM return_audit WHERE period = '202404'
