-- What each claim should have been.
-- uses: audited_claims, eligible_baskets, match_slabs, rate_terms
WITH assigned AS (
    SELECT * FROM eligible_baskets JOIN match_slabs USING (period, invoice_id, scheme_code, ship_date, group_name)
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id, scheme_code, ship_date, sub_brandform
        ORDER BY discount DESC, group_name, rate DESC, per_unit DESC, buy_min, buy_max, by_quantity) = 1
), recomputed AS (
    SELECT invoice_id, scheme_code, ship_date,
           round(if(per_unit, sum(qty)::DECIMAL(24, 6) * rate, sum(gross)::DECIMAL(24, 6) * rate * 0.01), 6) AS discount
    FROM assigned
    GROUP BY invoice_id, scheme_code, ship_date, group_name, by_quantity, buy_min, buy_max, per_unit, rate
), prices AS (
    SELECT invoice_id, scheme_code, ship_date, sum(discount)::DECIMAL(18, 6) AS priced FROM recomputed GROUP BY ALL
), bought AS (
    SELECT invoice_id, scheme_code, ship_date, count(DISTINCT group_name) AS groups_bought
    FROM eligible_baskets GROUP BY ALL
), limits AS (
    SELECT scheme_code, count(DISTINCT group_name) AS group_count, min(usage_limit) AS usage_limit, min(cap) AS cap
    FROM rate_terms GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY period, scheme_code, retailer_id ORDER BY ship_date, invoice_id)
        AS use_number
    FROM audited_claims
    JOIN prices USING (invoice_id, scheme_code, ship_date)
    JOIN bought USING (invoice_id, scheme_code, ship_date)
    JOIN limits USING (scheme_code)
), limited AS (
    SELECT *, coalesce(usage_limit > 0 AND use_number > usage_limit, false) AND EXISTS (
        FROM audited_claims c
        WHERE c.period = n.period AND c.scheme_code = n.scheme_code AND c.retailer_id = n.retailer_id AND c.amount > 0
    ) AS over_limit
    FROM numbered n
)
SELECT period, invoice_id, scheme_code, ship_date, retailer_id, amount AS claimed, priced,
       groups_bought < group_count AS groups_missing, use_number, over_limit,
       coalesce(cap < if(over_limit, 0, priced), false) AS capped,
       if(capped, cap, if(over_limit, 0, priced))::DECIMAL(18, 6) AS expected
FROM limited
