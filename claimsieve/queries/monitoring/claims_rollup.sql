-- Claims with subtotals down the sales hierarchy.
-- uses: consolidate_claims
SELECT (4 - grouping(period) - grouping(distributor_id) - grouping(site) - grouping(branch_id))::INT AS depth,
       period, distributor_id, site, branch_id, count(*) AS claim_count, count(DISTINCT retailer_id) AS retailer_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS claimed, coalesce(sum(amount) FILTER (amount < 0), 0) AS reversed
FROM consolidate_claims
LEFT JOIN (SELECT branch_id, min(upper(trim(site, ' '))) AS site FROM branches GROUP BY branch_id) USING (branch_id)
GROUP BY ROLLUP (period, distributor_id, site, branch_id)
