-- The terms that only one feed has, for the schemes that are in both.
WITH listed AS (
    SELECT *, unnest(if(feed = 'main', string_split(members, '|'), [members])) AS member FROM scheme_master
), terms AS (
    SELECT scheme_code, feed, 'members' AS aspect, [group_name, upper(level_type), upper(trim(member, ' '))] AS term
    FROM listed WHERE member IS NOT NULL
    UNION
    SELECT scheme_code, feed, 'slabs', [group_name, if(upper(scheme_type) = 'QUANTITY', 'units', 'value'),
           buy_min::TEXT, buy_max::TEXT, lower(get_type), rate::TEXT]
    FROM scheme_master
    UNION
    SELECT scheme_code, feed, 'limits', [cap::TEXT, usage_limit::TEXT, min_variety::TEXT] FROM scheme_master
), lone AS (
    SELECT * FROM terms QUALIFY count(*) OVER (PARTITION BY scheme_code, aspect, term) = 1
)
SELECT scheme_code, aspect, count(*) FILTER (feed = 'main') AS main_only,
       count(*) FILTER (feed = 'fallback') AS fallback_only
FROM lone
WHERE scheme_code IN (SELECT scheme_code FROM scheme_master GROUP BY scheme_code HAVING count(DISTINCT feed) = 2)
GROUP BY scheme_code, aspect
