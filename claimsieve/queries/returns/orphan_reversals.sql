-- The negative claims that the return audit ties to no original claim.
-- uses: audited_claims, return_audit
WITH tied AS (
    SELECT period, scheme_code, unnest(string_split(return_ids, ',')) AS invoice_id FROM return_audit
), originals AS (
    SELECT DISTINCT document_id, original_invoice_id FROM document_lines WHERE original_invoice_id <> ''
), original_claims AS (
    SELECT document_id, scheme_code, ship_date FROM originals JOIN audited_claims ON invoice_id = original_invoice_id
)
SELECT period, invoice_id, scheme_code, ship_date, distributor_id, amount,
       CASE WHEN invoice_id NOT IN (SELECT document_id FROM document_lines) THEN 'no_document'
            WHEN invoice_id NOT IN (SELECT document_id FROM originals) THEN 'no_original'
            WHEN invoice_id IN (SELECT document_id FROM originals WHERE original_invoice_id = document_id)
                THEN 'self_return'
            WHEN NOT EXISTS (FROM original_claims o WHERE document_id = c.invoice_id AND o.scheme_code = c.scheme_code)
                THEN 'original_unclaimed'
            WHEN NOT EXISTS (FROM original_claims o WHERE document_id = c.invoice_id AND o.scheme_code = c.scheme_code
                             AND o.ship_date >= c.run_end - INTERVAL 3 MONTH) THEN 'too_old'
            ELSE 'goods_unmatched' END AS reason
FROM audited_claims c ANTI JOIN tied USING (period, scheme_code, invoice_id)
WHERE amount < 0
