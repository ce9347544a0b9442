-- Every release rule that a period's claimed code matches.
-- uses: cycle
WITH names AS (
    SELECT DISTINCT strftime(ship_date, '%Y%m') AS period, scheme_code, scheme_name
    FROM claims JOIN cycle ON day(ship_date) <= cycle.last_day
)
SELECT period, scheme_code, r.*
FROM names JOIN release_rules r ON scheme_code LIKE pattern || '%'
WHERE use_keyword = 'No' OR (use_keyword = 'Yes' AND contains(lower(scheme_name), lower(keyword)))
