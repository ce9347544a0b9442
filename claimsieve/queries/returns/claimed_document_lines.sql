-- Each claim's document lines, with the groups of its scheme that target them.
-- uses: consolidate_claims, return_terms
SELECT c.invoice_id, c.scheme_code, c.ship_date, d.period AS booked_in, d.original_invoice_id, d.txn_type,
       coalesce(upper(trim(d.sub_brandform, ' ')), '') AS sub_brandform,
       coalesce(qty, 0) AS qty, coalesce(gross, 0) AS gross, coalesce(net, 0) AS net,
       (SELECT list(DISTINCT group_name) FROM return_terms t
        WHERE t.scheme_code = c.scheme_code
          AND t.member = upper(trim(CASE t.level WHEN 'CATEGORY' THEN p.category WHEN 'BRAND' THEN p.brand
              WHEN 'BRANDFORM' THEN p.brandform WHEN 'SUB-BRANDFORM' THEN d.sub_brandform
              WHEN 'SKU' THEN d.product_id END, ' '))) AS targeted_by
FROM consolidate_claims c
JOIN document_lines d ON d.document_id = c.invoice_id AND d.document_date = c.ship_date
    AND d.retailer_id = c.retailer_id
LEFT JOIN products p ON p.product_id = d.product_id
