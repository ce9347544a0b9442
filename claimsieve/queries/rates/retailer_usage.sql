-- The days on which each retailer used a limited scheme.
-- uses: consolidate_claims, rate_terms
SELECT period, scheme_code, retailer_id, usage_limit, count(DISTINCT ship_date) AS use_days,
       use_days > usage_limit AS over_used
FROM consolidate_claims
JOIN (SELECT scheme_code, min(usage_limit) AS usage_limit FROM rate_terms GROUP BY ALL) USING (scheme_code)
WHERE usage_limit > 0 AND amount > 0 AND retailer_id IS NOT NULL
GROUP BY period, scheme_code, retailer_id, usage_limit
