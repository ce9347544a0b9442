-- The claims that no mapping row of their scheme grants.
-- uses: consolidate_claims
WITH compared AS (
    SELECT c.*,
           m.distributor_id IS NULL OR m.distributor_id IS NOT DISTINCT FROM c.distributor_id AS distributor_agrees,
           m.branch_id IS NULL OR m.branch_id IS NOT DISTINCT FROM c.branch_id AS branch_agrees,
           m.retailer_id IS NULL OR m.retailer_id IS NOT DISTINCT FROM c.retailer_id AS retailer_agrees
    FROM consolidate_claims c JOIN scheme_mapping m USING (scheme_code)
)
SELECT period, invoice_id, scheme_code, ship_date, distributor_id, branch_id, retailer_id, amount,
       CASE WHEN NOT bool_or(distributor_agrees) THEN 'distributor'
            WHEN NOT bool_or(distributor_agrees AND branch_agrees) THEN 'branch' ELSE 'retailer' END AS failed_at
FROM compared
GROUP BY ALL
HAVING NOT bool_or(distributor_agrees AND branch_agrees AND retailer_agrees)
