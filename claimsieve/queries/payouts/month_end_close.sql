-- The control totals after both closes of April 2024.
-- uses: april_audit_totals, distributor_statement, mid_april_summary_totals
-- uses: scheme_summary_monthly, site_summary_monthly
SELECT * FROM april_audit_totals
UNION ALL
SELECT * FROM mid_april_summary_totals
UNION ALL
SELECT 'scheme_summary_monthly', count(*), coalesce(sum(total_disallowance), 0)
FROM scheme_summary_monthly WHERE period = '202404'
UNION ALL
SELECT 'site_summary_monthly', count(*), coalesce(sum(net_payable), 0) FROM site_summary_monthly WHERE period = '202404'
UNION ALL
SELECT 'distributor_statement', count(*), coalesce(sum(total) FILTER (line_no = 22), 0)
FROM distributor_statement WHERE period = '202404'
