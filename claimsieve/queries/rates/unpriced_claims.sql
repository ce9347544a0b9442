-- The claims that the rate audit never prices.
-- uses: audited_claims, eligible_baskets, expected_discount, rate_terms
SELECT period, invoice_id, scheme_code, ship_date, distributor_id, amount,
       CASE WHEN scheme_end IS NULL OR scheme_end < run_start THEN 'scheme_ended'
            WHEN scheme_code NOT IN (SELECT scheme_code FROM rate_terms) THEN 'no_terms'
            WHEN NOT EXISTS (FROM invoice_lines l WHERE l.invoice_id = c.invoice_id
                             AND l.retailer_id = c.retailer_id AND l.invoice_date = c.ship_date) THEN 'no_lines'
            WHEN NOT EXISTS (FROM eligible_baskets b WHERE b.invoice_id = c.invoice_id
                             AND b.scheme_code = c.scheme_code AND b.ship_date = c.ship_date) THEN 'no_eligible_product'
            ELSE 'no_slab' END AS reason
FROM audited_claims c ANTI JOIN expected_discount USING (invoice_id, scheme_code, ship_date)
