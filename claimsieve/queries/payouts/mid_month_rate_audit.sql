-- The wrong rates as the mid-month run found them.
-- mid-month of: rate_audit
SELECT * FROM rate_audit
