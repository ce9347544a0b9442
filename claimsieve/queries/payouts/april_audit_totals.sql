-- The control totals of the six tables that both closes of April 2024 store.
-- uses: channel_audit, claim_ledger, classify_schemes, rate_audit, readiness_check, return_audit
SELECT 'readiness_check' AS table_name, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM readiness_check WHERE period = '202404'
UNION ALL SELECT 'classify_schemes', count(*), 0 FROM classify_schemes WHERE period = '202404'
UNION ALL SELECT 'return_audit', count(*), coalesce(sum(disallowance), 0) FROM return_audit WHERE period = '202404'
UNION ALL SELECT 'rate_audit', count(*), coalesce(sum(difference), 0) FROM rate_audit WHERE period = '202404'
UNION ALL SELECT 'channel_audit', count(*), 0 FROM channel_audit WHERE period = '202404'
UNION ALL SELECT 'claim_ledger', count(*), coalesce(sum(amount), 0) FROM claim_ledger WHERE period = '202404'
