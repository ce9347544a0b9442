-- The date that each text in the sheets' date columns stands for.
WITH texts AS (
    SELECT DISTINCT typed, trim(typed, ' ') AS t
    FROM (SELECT unnest([start_date, end_date]) AS typed FROM scheme_sheets)
)
SELECT typed, (CASE
    WHEN t SIMILAR TO '\d{8}' THEN try_strptime(t, '%Y%m%d')
    WHEN t SIMILAR TO '\d\d?/\d\d?/\d\d \d\d?:\d\d'
        THEN try_strptime(regexp_replace(t, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
    WHEN t SIMILAR TO '\d\d?/\d\d?/\d\d' THEN try_strptime(t[:-3] || '20' || t[-2:], '%m/%d/%Y')
    WHEN t SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(t, '%m/%d/%Y')
    WHEN t SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(t, '%Y-%m-%d')
    WHEN t SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{3})?' THEN try_strptime(t[:19], '%Y-%m-%d %H:%M:%S')
    WHEN t SIMILAR TO '\d{4}/\d\d/\d\d' THEN try_strptime(t, '%Y/%m/%d')
    WHEN t SIMILAR TO '\d\d?-[A-Za-z]{3}-\d\d' THEN try_strptime(t[:-3] || '20' || t[-2:], '%d-%b-%Y')
    WHEN t SIMILAR TO '\d\d-\d\d-\d{4}' THEN try_strptime(t, '%d-%m-%Y')
    WHEN t SIMILAR TO '([A-Za-z]+, )?[A-Za-z]+ \d\d, \d{4}'
        THEN try_strptime(regexp_replace(t, '^[A-Za-z]+, ', ''), '%B %d, %Y')
END)::DATE AS meant
FROM texts
