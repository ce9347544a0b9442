-- The bands that overlap or leave a gap.
WITH steps AS (
    SELECT feed, scheme_code, group_name, if(bool_or(upper(scheme_type) = 'QUANTITY'), 1, 0.01) AS step
    FROM scheme_master GROUP BY ALL
), bands AS (
    SELECT DISTINCT feed, scheme_code, group_name, buy_min, buy_max FROM scheme_master WHERE buy_min <= buy_max
), followers AS (
    SELECT band.*, max(earlier.buy_max) AS reached
    FROM bands band JOIN bands earlier USING (feed, scheme_code, group_name)
    WHERE (earlier.buy_min, earlier.buy_max) < (band.buy_min, band.buy_max)
    GROUP BY ALL
)
SELECT followers.*, CASE WHEN buy_min <= reached THEN 'overlap' ELSE 'gap' END AS conflict
FROM followers JOIN steps USING (feed, scheme_code, group_name)
WHERE buy_min <= reached OR buy_min - reached > step
