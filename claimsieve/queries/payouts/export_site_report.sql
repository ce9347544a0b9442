-- The month-end site summary, rounded and without the settlement column.
-- uses: site_summary_monthly
SELECT period, distributor_id, distributor_name, site,
       round(COLUMNS(* EXCLUDE (period, distributor_id, distributor_name, site, settlement)), 2)
FROM site_summary_monthly
