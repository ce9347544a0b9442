-- The bridge from the statement to the payouts, cause by cause.
-- uses: both_payouts, distributor_statement, itemised_fortnight_ledger, itemised_ledger
WITH stated AS (
    SELECT period, distributor_id, sum(total) FILTER (line_no = 22) AS statement_payment,
           sum(total) FILTER (line_no = 19) AS untagged, sum(total) FILTER (line_no = 16) AS returns_line
    FROM distributor_statement GROUP BY ALL
), entries AS (
    SELECT period, m.distributor_id, m.amount, coalesce(f.first_payout, 0) + m.second_payout AS released,
           if(day(ship_date) <= 14, m.fortnight_remark, m.monthly_remark) AS remark,
           (remark IN ('Not Consider - Site Plan', 'Not Consider-PPD', 'Not Consider-CPC', 'Not Consider-Ullage',
                'Not Consider - Key Account', 'Not Consider - Productivity', 'Not Consider - GB',
                'Not Consider-MR-I-Adaptive')
            OR day(ship_date) <= 14 AND remark IN ('Not Consider - Laundry Plan', 'Not Consider - Multi Brand Scheme')
           ) IS TRUE AS left_out
    FROM itemised_ledger m LEFT JOIN itemised_fortnight_ledger f USING (period, invoice_id, scheme_code, ship_date)
    WHERE m.shipped_now
), releases AS (
    SELECT period, distributor_id, sum(amount) FILTER (left_out AND released <> 0) AS despite,
           sum(amount) FILTER (released = 2 * amount) AS twice,
           sum(amount) FILTER (NOT left_out AND released = 0) AS never
    FROM entries GROUP BY ALL
), paid AS (
    SELECT period, distributor_id, sum(not_approved) AS withheld, sum(return_cm + return_pm) AS clawed_back,
           sum(wrong_rate + free_goods + wrong_channel + wrong_date + settlement) AS faults, sum(net_payable) AS net
    FROM both_payouts GROUP BY ALL
)
SELECT period, distributor_id, statement_payment, coalesce(despite, 0) AS excluded_but_released,
       coalesce(twice, 0) AS released_twice, coalesce(never, 0) AS not_released, untagged AS untagged_returns,
       coalesce(withheld, 0) AS not_approved, coalesce(faults, 0) AS claim_faults,
       coalesce(clawed_back, 0) + returns_line AS further_returns, coalesce(net, 0) AS net_payable
FROM stated LEFT JOIN releases USING (period, distributor_id) LEFT JOIN paid USING (period, distributor_id)
