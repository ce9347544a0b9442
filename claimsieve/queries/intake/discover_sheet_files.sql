-- The month and load of each delivered file.
SELECT path, period,
       CASE WHEN period IS NULL OR NOT ends_with(name, '.xlsx') THEN 'ignored'
            WHEN starts_with(name, 'settlement') OR starts_with(name, 'settelment') THEN 'settlement'
            WHEN starts_with(name, 'dime') THEN 'secondary'
            WHEN contains(name, 'channel') AND NOT contains(name, 'dime') THEN 'primary'
            ELSE 'ignored' END AS kind,
       octet_length(content) AS size_bytes
FROM (
    SELECT *, lower(regexp_extract(path, '[^/]*$')) AS name, regexp_extract(path, '(?s)^(.*)/', 1) AS folder,
           CASE WHEN regexp_full_match(folder, '[A-Za-z]{3}-\d\d')
                THEN '20' || folder[5:] || strftime(try_strptime(folder[:3], '%b'), '%m') END AS period
    FROM workbooks
)
