-- Each original claim's returns and reversals.
-- uses: consolidate_claims, remaining_baskets, returned_goods
WITH bought AS (
    SELECT period, invoice_id, scheme_code, ship_date, sub_brandform, max(original_gross) AS original_gross
    FROM remaining_baskets GROUP BY ALL
), documents AS (
    SELECT b.period, b.invoice_id, b.scheme_code, b.ship_date, return_id, return_date, reversal, sum(gross) AS gross
    FROM bought b JOIN returned_goods r
      ON r.period = b.period AND r.original_invoice_id = b.invoice_id AND r.scheme_code = b.scheme_code
     AND r.sub_brandform = b.sub_brandform
    GROUP BY ALL
), whole AS (
    SELECT period, invoice_id, scheme_code, ship_date, sum(original_gross) AS original_gross FROM bought GROUP BY ALL
)
SELECT period, invoice_id, scheme_code, ship_date, string_agg(DISTINCT return_id, ',' ORDER BY return_id) AS return_ids,
       max(return_date) AS last_return_date, amount AS original_amount, sum(reversal)::DECIMAL(18, 6) AS reversed,
       sum(DISTINCT reversal)::DECIMAL(18, 6) AS distinct_reversed,
       amount::DOUBLE * (sum(gross)::DOUBLE / nullif(original_gross, 0)::DOUBLE) AS prorata_reversal
FROM documents
JOIN whole USING (period, invoice_id, scheme_code, ship_date)
JOIN (SELECT invoice_id, scheme_code, ship_date, amount FROM consolidate_claims)
    USING (invoice_id, scheme_code, ship_date)
GROUP BY period, invoice_id, scheme_code, ship_date, amount, original_gross
