-- The slabs that each claim's groups fall in, and the discount there.
-- uses: eligible_baskets, rate_terms
WITH bought AS (
    SELECT period, invoice_id, scheme_code, ship_date, group_name,
           sum(qty)::DECIMAL(24, 6) AS qty, sum(gross)::DECIMAL(24, 6) AS gross, sum(net) AS net
    FROM eligible_baskets GROUP BY ALL
), slabs AS (
    SELECT DISTINCT scheme_code, group_name, by_quantity, buy_min, buy_max, per_unit, rate FROM rate_terms
)
SELECT period, invoice_id, scheme_code, ship_date, group_name, by_quantity, buy_min, buy_max, per_unit, rate,
       abs(if(by_quantity, qty, net))::DECIMAL(18, 6) AS measure,
       round(if(per_unit, qty * rate, gross * rate * 0.01), 6)::DECIMAL(18, 6) AS discount
FROM bought JOIN slabs USING (scheme_code, group_name)
WHERE measure BETWEEN buy_min AND buy_max
