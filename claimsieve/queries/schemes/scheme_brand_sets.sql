-- The brand families that each claimed trade plan promotes.
-- uses: matching_rules, effective_master, product_families
WITH members AS (
    SELECT DISTINCT scheme_code, upper(level_type) AS level,
           trim(regexp_replace(lower(member), '[^a-z0-9]+', ' ', 'g'), ' ') AS member
    FROM effective_master
    WHERE upper(trim(group_name, ' ')) <> 'GROUP_LEVEL1' OR upper(trim(level_type, ' ')) <> 'CATEGORY'
), reached AS (
    SELECT scheme_code, family FROM members JOIN product_families ON level = 'CATEGORY' AND member = category
    UNION SELECT scheme_code, family FROM members JOIN product_families ON level = 'BRAND' AND member = brand
    UNION SELECT scheme_code, family FROM members JOIN product_families ON level = 'BRANDFORM' AND member = brandform
    UNION SELECT scheme_code, family FROM members JOIN product_families
        ON level = 'SUB-BRANDFORM' AND member = sub_brandform
    UNION SELECT scheme_code, family FROM members JOIN product_families ON level = 'SKU' AND member = product_id
), candidates AS (
    SELECT DISTINCT period, scheme_code FROM matching_rules WHERE pattern[:3] IN ('LTR', 'LTT', 'LSS')
)
SELECT period, scheme_code, coalesce(string_agg(family, ',' ORDER BY family), '') AS families,
       count(family)::INT AS family_count
FROM candidates JOIN reached USING (scheme_code)
GROUP BY period, scheme_code
