-- The return audit after the waiver of February 2024.
-- uses: return_audit
SELECT period, invoice_id, scheme_code, ship_date, return_kind, if(waived, 0, disallowance) AS disallowance, waived
FROM (
    SELECT *, period = '202402'
        AND (ends_with(scheme_code, 'MRI') OR scheme_code IN ('LTR2401N00000101', 'LSS2401N00000103_K2')) AS waived
    FROM return_audit
)
