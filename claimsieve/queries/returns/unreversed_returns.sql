-- The returns of promoted goods whose claim was never reversed.
-- uses: consolidate_claims, eligible_baskets
SELECT c.invoice_id, c.scheme_code, c.ship_date, d.document_id AS return_id, min(document_date) AS return_date,
       sum(coalesce(gross, 0))::DECIMAL(18, 6) AS returned_gross, c.amount
FROM document_lines d JOIN consolidate_claims c
    ON c.invoice_id = d.original_invoice_id AND c.ship_date <= d.document_date
WHERE d.qty < 0 AND d.original_invoice_id NOT IN ('', d.document_id) AND c.amount > 0
  AND EXISTS (FROM eligible_baskets b
              WHERE b.invoice_id = c.invoice_id AND b.scheme_code = c.scheme_code AND b.ship_date = c.ship_date
                AND b.sub_brandform = nullif(upper(trim(d.sub_brandform, ' ')), ''))
  AND NOT EXISTS (FROM claims r WHERE r.invoice_id = d.document_id AND r.scheme_code = c.scheme_code AND r.amount < 0)
GROUP BY ALL
