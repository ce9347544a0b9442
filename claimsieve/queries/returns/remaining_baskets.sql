-- What each retailer kept of an invoice after a month's returns.
-- uses: audited_claims, claimed_document_lines, returned_goods
WITH named AS (
    SELECT DISTINCT period, original_invoice_id AS invoice_id, scheme_code, run_end
    FROM returned_goods JOIN (SELECT DISTINCT period, run_end FROM audited_claims) USING (period)
), bought AS (
    SELECT period, invoice_id, scheme_code, ship_date, group_name, sub_brandform,
           sum(qty) AS qty, sum(gross) AS gross, sum(net) AS net
    FROM named
    JOIN (SELECT *, unnest(targeted_by) AS group_name FROM claimed_document_lines) USING (invoice_id, scheme_code)
    WHERE ship_date BETWEEN run_end - INTERVAL 3 MONTH AND run_end
    GROUP BY ALL
), came_back AS (
    SELECT period, original_invoice_id AS invoice_id, scheme_code, sub_brandform,
           sum(qty) AS qty, sum(gross) AS gross, sum(net) AS net
    FROM returned_goods GROUP BY ALL
)
SELECT period, invoice_id, scheme_code, ship_date, group_name, sub_brandform, b.gross::DECIMAL(18, 6) AS original_gross,
       (b.qty + coalesce(r.qty, 0))::BIGINT AS qty, (b.gross + coalesce(r.gross, 0))::DECIMAL(18, 6) AS gross,
       (b.net + coalesce(r.net, 0))::DECIMAL(18, 6) AS net
FROM bought b LEFT JOIN came_back r USING (period, invoice_id, scheme_code, sub_brandform)
QUALIFY bool_or(r.qty IS NOT NULL) OVER (PARTITION BY period, invoice_id, scheme_code, ship_date)
