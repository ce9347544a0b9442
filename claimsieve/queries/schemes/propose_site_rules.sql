-- A rule for each site code that matches none.
-- uses: resolve_release_rules
SELECT DISTINCT scheme_code AS pattern, 'No' AS use_keyword, 'No' AS keyword, 'Site' AS brand_type,
       'Not Consider' AS fortnight_flag, 'Not Consider' AS monthly_flag,
       'Not Consider - Site Plan' AS fortnight_remark, 'Not Consider - Site Plan' AS monthly_remark
FROM resolve_release_rules r
WHERE r.pattern IS NULL AND NOT starts_with(scheme_code, 'L')
