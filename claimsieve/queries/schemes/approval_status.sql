-- Whether each claimed scheme is approved, missing or approved with another usage count.
-- uses: consolidate_claims, repair_sheet_dates
WITH claimed AS (
    SELECT DISTINCT period, scheme_code, trim(scheme_code, ' ') AS code,
           regexp_replace(code, '^(LTR....N.*)[A-Z]$', '\1') AS base
    FROM consolidate_claims
), live AS (
    SELECT period, trim(scheme_code, ' ') AS code, regexp_replace(code, '^(LTR....N.*)[A-Z]$', '\1') AS base,
           try_cast(disbursement_count AS DECIMAL(38, 12)) AS approved_count
    FROM repair_sheet_dates
    WHERE sheet IN ('primary', 'secondary') AND end_date >= try_strptime(period, '%Y%m')
), fallback AS (
    SELECT DISTINCT trim(scheme_code, ' ') AS code, usage_limit FROM scheme_master WHERE feed = 'fallback'
), checked AS (
    SELECT *,
           EXISTS (FROM live l JOIN fallback f ON f.code = l.code
                   WHERE l.period = c.period AND l.code = c.base AND approved_count <> usage_limit) AS failed,
           EXISTS (FROM fallback f WHERE f.code = c.code) AS in_fallback,
           EXISTS (FROM live l WHERE l.period = c.period AND l.base = c.base) AS listed_monthly,
           EXISTS (FROM live l WHERE l.period = c.period
                   AND if(ends_with(l.code, '_NC'), l.code, l.base) = c.base) AS listed_fortnight
    FROM claimed c
)
SELECT period, scheme_code,
       CASE WHEN starts_with(code, 'LFG') THEN 'SCHEME EXIST IN CS' WHEN failed THEN 'CHECK FAILED IN CS'
            WHEN in_fallback AND NOT listed_fortnight THEN 'MISSING IN CS'
            ELSE 'SCHEME EXIST IN CS' END AS fortnight_status,
       CASE WHEN failed THEN 'CHECK FAILED IN CS' WHEN in_fallback AND NOT listed_monthly THEN 'MISSING IN CS'
            ELSE 'SCHEME EXIST IN CS' END AS monthly_status
FROM checked
