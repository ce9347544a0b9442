-- Row counts and control totals per feed and month.
SELECT 'claims' AS table_name, strftime(ship_date, '%Y%m') AS period, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows, sum(coalesce(amount, 0))::DECIMAL(38, 6) AS control_total
FROM claims t GROUP BY 2
UNION ALL
SELECT 'invoice_lines', period, count(*), count(DISTINCT t), sum(coalesce(gross, 0)) FROM invoice_lines t GROUP BY 2
UNION ALL
SELECT 'document_lines', period, count(*), count(DISTINCT t), sum(coalesce(gross, 0)) FROM document_lines t GROUP BY 2
UNION ALL
SELECT 'scheme_sheets', period, count(*), count(DISTINCT t), 0 FROM scheme_sheets t GROUP BY 2
