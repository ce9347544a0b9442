-- The scope of every distinct mapping row.
SELECT DISTINCT scheme_code, distributor_id, branch_id, retailer_id,
       CASE WHEN all_set AND upper(trim(scheme_code, ' ')) LIKE 'LTR____N%'
             AND upper(trim(scheme_code, ' '))[:16] IN (
                 SELECT upper(trim(scheme_code, ' '))[:16] FROM scheme_sheets WHERE sheet = 'primary')
            THEN 'Extracted schemes from retailer in CS'
            WHEN branch_id IS NOT NULL AND retailer_id IS NULL THEN 'Branch Level Scheme'
            WHEN all_set THEN 'Retailer Level Scheme'
            WHEN branch_id IS NULL AND retailer_id IS NULL THEN 'Distributor Level Scheme' END AS scope
FROM (SELECT *, (distributor_id || branch_id || retailer_id) IS NOT NULL AS all_set FROM scheme_mapping)
