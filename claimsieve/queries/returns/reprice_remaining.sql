-- The discount that the kept goods still earn.
-- uses: remaining_baskets, return_terms
WITH kept AS (
    SELECT period, invoice_id, scheme_code, ship_date, group_name, sum(qty)::DECIMAL(24, 6) AS group_qty,
           sum(gross)::DECIMAL(24, 6) AS group_gross, sum(net) AS group_net, bool_or(qty <> 0) AS has_goods
    FROM remaining_baskets GROUP BY ALL
), matched AS (
    SELECT *, round(if(per_unit, group_qty * rate, group_gross * rate * 0.01), 6) AS discount
    FROM kept
    JOIN (SELECT DISTINCT scheme_code, group_name, by_quantity, buy_min, buy_max, per_unit, rate FROM return_terms)
        USING (scheme_code, group_name)
    WHERE abs(if(by_quantity, group_qty, group_net)) BETWEEN buy_min AND buy_max
), assigned AS (
    SELECT * FROM remaining_baskets JOIN matched USING (period, invoice_id, scheme_code, ship_date, group_name)
    QUALIFY row_number() OVER (
        PARTITION BY period, invoice_id, scheme_code, ship_date, sub_brandform
        ORDER BY CASE upper(group_name) WHEN 'GROUP_LEVEL1' THEN 1 WHEN 'GROUP_LEVEL2' THEN 2
                      WHEN 'GROUP_LEVEL3' THEN 3 WHEN 'GROUP_LEVEL4' THEN 4 ELSE 5 END,
                 discount DESC, group_name, rate DESC, per_unit DESC, buy_min, buy_max, by_quantity) = 1
), recomputed AS (
    SELECT period, invoice_id, scheme_code, ship_date,
           round(if(per_unit, sum(qty)::DECIMAL(24, 6) * rate, sum(gross)::DECIMAL(24, 6) * rate * 0.01), 6) AS discount
    FROM assigned
    GROUP BY period, invoice_id, scheme_code, ship_date, group_name, by_quantity, buy_min, buy_max, per_unit, rate
), prices AS (
    SELECT period, invoice_id, scheme_code, ship_date, sum(discount) AS price FROM recomputed GROUP BY ALL
), coverage AS (
    SELECT period, invoice_id, scheme_code, ship_date, count(DISTINCT group_name) AS covered
    FROM matched WHERE has_goods GROUP BY ALL
), limits AS (
    SELECT scheme_code, count(DISTINCT group_name) AS group_count, min(cap) AS cap FROM return_terms GROUP BY ALL
)
SELECT period, invoice_id, scheme_code, ship_date, coalesce(price, 0)::DECIMAL(18, 6) AS repriced,
       coalesce(covered, 0) AS groups_kept, if(groups_kept < group_count, 0, repriced) AS entitlement,
       if(cap < entitlement, cap, entitlement) AS capped_entitlement
FROM (SELECT DISTINCT period, invoice_id, scheme_code, ship_date FROM remaining_baskets)
LEFT JOIN prices USING (period, invoice_id, scheme_code, ship_date)
LEFT JOIN coverage USING (period, invoice_id, scheme_code, ship_date)
JOIN limits USING (scheme_code)
