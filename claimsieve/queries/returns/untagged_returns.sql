-- The discount on saleable returns that name themselves.
SELECT strftime(document_date, '%Y%m') AS period, distributor_id,
       coalesce(sum(discount) FILTER (day(document_date) <= 14), 0) AS first_half,
       coalesce(sum(discount) FILTER (day(document_date) > 14), 0) AS second_half
FROM document_lines
WHERE original_invoice_id = document_id AND txn_type = 'Saleable RETURN' AND distributor_id IS NOT NULL
GROUP BY 1, 2
