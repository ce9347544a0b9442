-- Each ledger claim's disallowance by cause.
-- uses: itemised_ledger
SELECT period, invoice_id, scheme_code, ship_date, amount,
       wrong_rate, free_goods, wrong_channel, wrong_date, settlement, return_cm, return_pm
FROM itemised_ledger
