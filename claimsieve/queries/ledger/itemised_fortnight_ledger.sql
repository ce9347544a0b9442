-- The mid-month ledger with each row's timing, brand type and disallowance components.
-- mid-month of: itemised_ledger
SELECT * FROM itemised_ledger
