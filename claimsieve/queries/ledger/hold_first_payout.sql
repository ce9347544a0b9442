-- The payouts after the hold of February 2024.
-- uses: release_split
SELECT period, invoice_id, scheme_code, ship_date, amount, if(held, 0, first_payout) AS first_payout, second_payout,
       held
FROM (
    SELECT *, period = '202402' AND (scheme_code IN ('LTR2401N00000102', 'LTT2401N00000104')
        OR (ends_with(scheme_code, 'MRI') AND scheme_code <> 'LTR2401N00000108_MRI')) AS held
    FROM release_split
)
