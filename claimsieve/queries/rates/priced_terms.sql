-- The terms in force in the form in which they are compared and priced.
-- uses: effective_master
SELECT * REPLACE (upper(trim(member, ' ')) AS member, coalesce(rate, 0)::DECIMAL(9, 4) AS rate),
       upper(level_type) AS level,
       coalesce(upper(scheme_type) = 'QUANTITY', false) AS by_quantity,
       coalesce(lower(get_type) = 'discount every', false) AS per_unit
FROM effective_master
WHERE group_name IS NOT NULL
