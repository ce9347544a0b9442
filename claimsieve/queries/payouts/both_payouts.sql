-- The two site summaries as one table.
-- uses: site_summary_fortnight, site_summary_monthly
SELECT period, 'monthly' AS cycle, * EXCLUDE (period, distributor_name) FROM site_summary_monthly
UNION ALL BY NAME
SELECT 'fortnight' AS cycle, * EXCLUDE (distributor_name), 0 AS return_pm FROM site_summary_fortnight
