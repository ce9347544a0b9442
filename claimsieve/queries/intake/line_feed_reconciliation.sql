-- The documents and products on which the two line feeds disagree.
WITH billed AS (
    SELECT invoice_id AS document_id, coalesce(trim(product_id, ' '), '') AS product_id,
           sum(coalesce(qty, 0))::BIGINT AS invoice_qty, sum(coalesce(gross, 0))::DECIMAL(18, 6) AS invoice_gross
    FROM invoice_lines GROUP BY 1, 2
), documented AS (
    SELECT document_id, coalesce(trim(product_id, ' '), '') AS product_id,
           sum(coalesce(qty, 0))::BIGINT AS document_qty, sum(coalesce(gross, 0))::DECIMAL(18, 6) AS document_gross
    FROM document_lines GROUP BY 1, 2
)
SELECT document_id, product_id,
       CASE WHEN document_qty IS NULL THEN 'invoice_only' WHEN invoice_qty IS NULL THEN 'document_only'
            ELSE 'different' END AS status,
       invoice_qty, invoice_gross, document_qty, document_gross
FROM billed FULL JOIN documented USING (document_id, product_id)
WHERE invoice_qty IS DISTINCT FROM document_qty OR invoice_gross IS DISTINCT FROM document_gross
