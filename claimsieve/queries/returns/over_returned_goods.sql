-- The products of which more came back than their invoice sold. Lines without a product count as one.
WITH sold AS (
    SELECT document_id AS invoice_id, trim(product_id, ' ') AS product_id, sum(qty)::BIGINT AS qty
    FROM document_lines WHERE qty >= 0 OR qty IS NULL GROUP BY 1, 2
), returned AS (
    SELECT original_invoice_id AS invoice_id, trim(product_id, ' ') AS product_id, -sum(qty)::BIGINT AS returned_qty,
           max(document_date) AS last_return_date
    FROM document_lines WHERE qty < 0 AND original_invoice_id NOT IN ('', document_id) GROUP BY 1, 2
)
SELECT invoice_id, r.product_id,
       coalesce(max(qty) FILTER (s.product_id IS NOT DISTINCT FROM r.product_id), 0) AS sold_qty,
       returned_qty, last_return_date, bool_or(s.product_id IS NULL) AS unnamed_goods
FROM returned r JOIN sold s USING (invoice_id)
GROUP BY invoice_id, r.product_id, returned_qty, last_return_date
HAVING returned_qty > sold_qty
