-- The discount to claw back after returns.
-- uses: reprice_remaining, return_totals
SELECT period, invoice_id, scheme_code, ship_date, return_ids, last_return_date, original_amount, reversed,
       prorata_reversal, entitlement, capped_entitlement,
       if(original_amount + reversed = 0, 0,
          greatest(original_amount + reversed - capped_entitlement, 0))::DECIMAL(18, 6) AS disallowance,
       if(original_amount + reversed = 0, 'Full Return', 'Partial Return') AS return_kind
FROM return_totals JOIN reprice_remaining USING (period, invoice_id, scheme_code, ship_date)
WHERE NOT list_contains(string_split(return_ids, ','), invoice_id)
