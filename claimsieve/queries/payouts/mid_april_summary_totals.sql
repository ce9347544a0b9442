-- The control totals of the two mid-month summaries of April 2024.
-- uses: scheme_summary_fortnight, site_summary_fortnight
SELECT 'scheme_summary_fortnight' AS table_name, count(*) AS row_count,
       coalesce(sum(total_disallowance), 0) AS control_total
FROM scheme_summary_fortnight WHERE period = '202404'
UNION ALL
SELECT 'site_summary_fortnight', count(*), coalesce(sum(net_payable), 0) FROM site_summary_fortnight
WHERE period = '202404'
