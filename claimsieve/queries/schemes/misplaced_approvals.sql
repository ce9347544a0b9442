-- The schemes on the secondary sheet that are not mapped at retailer level.
-- uses: mapping_scopes
SELECT DISTINCT period, scheme_code, EXISTS (FROM scheme_mapping m WHERE m.scheme_code = s.scheme_code) AS mapped
FROM scheme_sheets s
WHERE sheet = 'secondary' AND scheme_code IS NOT NULL
  AND NOT EXISTS (FROM mapping_scopes m WHERE m.scheme_code = s.scheme_code AND scope = 'Retailer Level Scheme')
