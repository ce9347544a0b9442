-- The promoted goods that came back with each negative claim.
-- uses: audited_claims, claimed_document_lines
SELECT period, invoice_id AS return_id, scheme_code, ship_date AS return_date, original_invoice_id, sub_brandform,
       amount AS reversal, sum(if(damaged, 0, qty))::BIGINT AS qty,
       sum(if(damaged, 0, gross))::DECIMAL(18, 6) AS gross, sum(if(damaged, 0, net))::DECIMAL(18, 6) AS net
FROM audited_claims
JOIN (SELECT *, upper(trim(txn_type, ' ')) = 'DAMAGED RETURN' AS damaged FROM claimed_document_lines)
    USING (invoice_id, scheme_code, ship_date)
WHERE amount < 0 AND booked_in = period AND original_invoice_id <> '' AND len(targeted_by) > 0
GROUP BY ALL
