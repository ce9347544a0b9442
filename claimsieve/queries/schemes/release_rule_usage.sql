-- For each distinct release rule, how many of the periods' claimed schemes it matches, and how many it decides.
WITH rules AS (
    SELECT DISTINCT * FROM release_rules
), named AS (
    SELECT DISTINCT strftime(ship_date, '%Y%m') AS period, scheme_code, scheme_name
    FROM claims WHERE scheme_code IS NOT NULL AND ship_date IS NOT NULL
), matches AS (
    SELECT DISTINCT period, scheme_code, rules.*
    FROM rules LEFT JOIN named ON scheme_code LIKE pattern || '%'
        AND (use_keyword = 'No' OR use_keyword = 'Yes' AND contains(lower(scheme_name), lower(keyword)))
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY period, scheme_code
        ORDER BY upper(trim(fortnight_flag, ' ')) IS DISTINCT FROM 'NOT CONSIDER', pattern, use_keyword, keyword,
                 brand_type, fortnight_flag, monthly_flag, fortnight_remark, monthly_remark) AS place
    FROM matches
)
SELECT * EXCLUDE (period, scheme_code, place),
       count(scheme_code) AS matched, count(scheme_code) FILTER (place = 1) AS decided
FROM ranked GROUP BY ALL
