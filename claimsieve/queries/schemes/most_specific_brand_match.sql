-- The brands named inside scheme members, without those that are part of a longer one found there.
-- uses: effective_master, brand_families
WITH members AS (
    SELECT DISTINCT scheme_code, trim(regexp_replace(lower(member), '[^a-z0-9]+', ' ', 'g'), ' ') AS member
    FROM effective_master
), found AS (
    SELECT * FROM members JOIN brand_families ON brand <> '' AND contains(' ' || member || ' ', ' ' || brand || ' ')
)
SELECT DISTINCT scheme_code, brand, family
FROM found f
WHERE NOT EXISTS (
    FROM found longer
    WHERE longer.scheme_code = f.scheme_code AND longer.member = f.member
      AND length(longer.brand) > length(f.brand) AND contains(longer.brand, f.brand))
