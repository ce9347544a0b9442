-- The terms in force for each claimed scheme, one member per row.
WITH claimed AS (
    SELECT * FROM scheme_master
    WHERE scheme_code IN (SELECT scheme_code FROM claims) AND NOT starts_with(scheme_code, 'RKWI')
), main_rows AS (
    SELECT *, unnest(string_split(members, '|')) AS member FROM claimed WHERE feed = 'main'
), fallback_rows AS (
    SELECT *, members AS member FROM claimed
    WHERE feed = 'fallback' AND scheme_code NOT IN (SELECT scheme_code FROM main_rows)
)
SELECT DISTINCT scheme_code, feed, scheme_type, valid_from, valid_to, group_name, level_type, member, slab_name,
       buy_min, buy_max, get_type, rate, cap, usage_limit, min_variety
FROM (FROM main_rows UNION ALL FROM fallback_rows)
