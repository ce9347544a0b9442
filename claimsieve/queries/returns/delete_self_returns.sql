-- A profile of the document lines that do not name their own document.
SELECT period, txn_type, count(*) AS row_count, count(DISTINCT document_id) AS documents,
       sum(coalesce(gross, 0)) AS gross
FROM document_lines
WHERE original_invoice_id IS DISTINCT FROM document_id
GROUP BY period, txn_type
