-- The sub-channel of each claimed return.
WITH found AS (
    SELECT return_id,
           (SELECT min(txn_customer_type) FROM invoice_lines WHERE invoice_id = return_id) AS own,
           (SELECT min(txn_customer_type) FROM invoice_lines JOIN document_lines ON invoice_id = original_invoice_id
            WHERE document_id = return_id AND original_invoice_id <> '') AS of_originals
    FROM (SELECT DISTINCT invoice_id AS return_id FROM claims WHERE starts_with(split_part(invoice_id, '-', 3), 'R'))
)
SELECT return_id, coalesce(own, of_originals) AS sub_channel, own IS NULL AND of_originals IS NOT NULL AS inherited
FROM found
