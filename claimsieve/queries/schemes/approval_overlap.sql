-- The schemes on both approval sheets of a month.
SELECT period, scheme_code, count(*) FILTER (sheet = 'primary') AS primary_rows,
       count(*) FILTER (sheet = 'secondary') AS secondary_rows
FROM scheme_sheets
WHERE scheme_code IS NOT NULL
GROUP BY period, scheme_code
HAVING primary_rows > 0 AND secondary_rows > 0
