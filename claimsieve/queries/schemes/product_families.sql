-- The normalised product hierarchy with each brand's family.
-- uses: brand_families
WITH normalised AS (
    SELECT trim(regexp_replace(lower(COLUMNS(*)), '[^a-z0-9]+', ' ', 'g'), ' ')
    FROM products WHERE brand NOT IN ('UNKNOWN', 'UNKNOWN ER', 'UNKNOWN SUBD')
)
SELECT DISTINCT product_id, category, brand, brandform, sub_brandform, family
FROM normalised LEFT JOIN brand_families USING (brand)
WHERE brand <> ''
