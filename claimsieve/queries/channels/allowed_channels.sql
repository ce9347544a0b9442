-- The channels and sub-channels that each approval sheet allows for a scheme.
WITH pieces AS (
    SELECT period, sheet, upper(trim(scheme_code, ' ')) AS scheme_code, all_types,
           upper(trim(unnest(string_split(coalesce(if(all_types, plan_for, customer_type), ''), ',')), ' ')) AS piece
    FROM (SELECT *, upper(trim(customer_type, ' ')) = 'ALL CUSTOMER TYPES' AS all_types FROM scheme_sheets)
    WHERE scheme_code IS NOT NULL
      AND (sheet = 'primary' OR (sheet = 'secondary' AND plan_for <> '' AND customer_type <> ''))
)
SELECT period, sheet, scheme_code,
       coalesce(string_agg(DISTINCT piece, ',' ORDER BY piece) FILTER (piece <> '' AND all_types), '') AS channels,
       coalesce(string_agg(DISTINCT piece, ',' ORDER BY piece) FILTER (piece <> '' AND NOT all_types), '')
           AS sub_channels
FROM pieces
GROUP BY period, sheet, scheme_code
