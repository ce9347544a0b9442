-- The channel and sub-channel that each invoice's lines of one month state.
-- uses: cycle
WITH billed AS (
    SELECT strftime(invoice_date, '%Y%m') AS period, invoice_id, max(upper(channel)) AS line_channel,
           max(upper(txn_customer_type)) AS at_sale, max(upper(customer_type)) AS on_file
    FROM invoice_lines JOIN cycle ON day(invoice_date) <= cycle.last_day GROUP BY 1, 2
), documented AS (
    SELECT strftime(document_date, '%Y%m') AS period, document_id AS invoice_id, max(upper(sub_channel)) AS on_document
    FROM document_lines JOIN cycle ON day(document_date) <= cycle.last_day WHERE trim(sub_channel, ' ') <> ''
    GROUP BY 1, 2
)
SELECT period, invoice_id, line_channel, coalesce(at_sale, on_file, on_document) AS sub_channel
FROM billed FULL JOIN documented USING (period, invoice_id)
