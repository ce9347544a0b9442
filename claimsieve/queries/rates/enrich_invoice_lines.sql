-- Every invoice line with its product hierarchy.
-- uses: cycle
SELECT invoice_id, invoice_date, retailer_id, l.product_id, category, brand, brandform,
       (SELECT min(upper(trim(d.sub_brandform, ' ')))
        FROM document_lines d JOIN cycle ON day(document_date) <= cycle.last_day
        WHERE d.document_id = l.invoice_id AND trim(d.product_id, ' ') = trim(l.product_id, ' ')
          AND last_day(d.document_date) = last_day(l.invoice_date)) AS sub_brandform,
       qty, gross, tax, net
FROM invoice_lines l LEFT JOIN products p ON p.product_id = l.product_id
