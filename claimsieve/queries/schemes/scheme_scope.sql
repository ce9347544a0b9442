-- The scope of each mapping of a claimed scheme, and the scheme's level.
-- uses: mapping_scopes
SELECT *, CASE WHEN bool_or(retailer_id IS NULL) OVER (PARTITION BY scheme_code) THEN 'Channel Level Scheme'
               ELSE 'Retailer Level Scheme' END AS scheme_level
FROM mapping_scopes
WHERE scheme_code IN (SELECT scheme_code FROM claims)
