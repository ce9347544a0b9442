-- For each claim, the invoice's goods that each group of the scheme targets.
-- uses: audited_claims, enrich_invoice_lines, rate_terms
SELECT c.period, c.invoice_id, c.scheme_code, c.ship_date, g.group_name, coalesce(l.sub_brandform, '') AS sub_brandform,
       sum(coalesce(qty, 0))::BIGINT AS qty, sum(coalesce(gross, 0))::DECIMAL(18, 6) AS gross,
       sum(coalesce(net, 0))::DECIMAL(18, 6) AS net
FROM audited_claims c
JOIN enrich_invoice_lines l ON l.invoice_id = c.invoice_id AND l.retailer_id = c.retailer_id
    AND l.invoice_date = c.ship_date
JOIN (SELECT DISTINCT scheme_code, group_name FROM rate_terms) g ON g.scheme_code = c.scheme_code
WHERE c.scheme_end >= c.run_start AND EXISTS (
    FROM rate_terms t
    WHERE t.scheme_code = g.scheme_code AND t.group_name = g.group_name
      AND t.member = upper(trim(CASE t.level WHEN 'CATEGORY' THEN l.category WHEN 'BRAND' THEN l.brand
          WHEN 'BRANDFORM' THEN l.brandform WHEN 'SUB-BRANDFORM' THEN l.sub_brandform
          WHEN 'SKU' THEN l.product_id END, ' ')))
GROUP BY ALL
