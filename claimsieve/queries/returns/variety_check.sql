-- Whether each group still holds its minimum number of sub-brandforms.
-- uses: effective_master, remaining_baskets
WITH kept AS (
    SELECT period, invoice_id, scheme_code, ship_date, group_name,
           count(*) FILTER (sub_brandform <> '' AND qty <> 0) AS kept_variety
    FROM remaining_baskets GROUP BY ALL
), judged AS (
    SELECT kept.*, min_variety, min_variety IS NULL OR kept_variety >= min_variety AS group_passes
    FROM kept
    LEFT JOIN (SELECT scheme_code, group_name, max(min_variety) AS min_variety FROM effective_master GROUP BY ALL)
        USING (scheme_code, group_name)
)
SELECT *, bool_and(group_passes) OVER (PARTITION BY period, invoice_id, scheme_code, ship_date) AS claim_passes
FROM judged
