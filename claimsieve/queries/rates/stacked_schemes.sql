-- The pairs of schemes that are claimed on the same goods of an invoice.
-- uses: consolidate_claims, eligible_baskets
WITH promoted AS (
    SELECT period, invoice_id, ship_date, scheme_code, amount, list(sub_brandform) AS goods
    FROM consolidate_claims JOIN eligible_baskets USING (period, invoice_id, scheme_code, ship_date)
    WHERE amount > 0 AND sub_brandform <> ''
    GROUP BY ALL
)
SELECT period, a.scheme_code AS scheme_a, b.scheme_code AS scheme_b, count(*) AS invoices,
       sum(a.amount) AS amount_a, sum(b.amount) AS amount_b
FROM promoted a JOIN promoted b USING (period, invoice_id, ship_date)
WHERE a.scheme_code < b.scheme_code AND list_has_any(a.goods, b.goods)
GROUP BY ALL
