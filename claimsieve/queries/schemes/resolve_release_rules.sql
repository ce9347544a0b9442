-- The release rule in force for each period and claimed code.
-- uses: audited_claims, matching_rules
WITH winners AS (
    SELECT *, lower(trim(fortnight_flag, ' ')) AS fortnight, lower(trim(monthly_flag, ' ')) AS monthly
    FROM matching_rules
    QUALIFY row_number() OVER (
        PARTITION BY period, scheme_code
        ORDER BY fortnight IS DISTINCT FROM 'not consider', pattern, use_keyword, keyword, brand_type,
                 fortnight_flag, monthly_flag, fortnight_remark, monthly_remark) = 1
)
SELECT period, scheme_code, pattern, brand_type,
       CASE fortnight WHEN 'consider' THEN 'Consider' WHEN 'not consider' THEN 'Not Consider' END AS fortnight_flag,
       CASE monthly WHEN 'consider' THEN 'Consider' WHEN 'not consider' THEN 'Not Consider' END AS monthly_flag,
       fortnight_remark AS fortnight_rule_remark, monthly_remark AS monthly_rule_remark
FROM (SELECT DISTINCT period, scheme_code FROM audited_claims) LEFT JOIN winners USING (period, scheme_code)
