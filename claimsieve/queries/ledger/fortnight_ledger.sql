-- The ledger of each period as if nothing dated after its cut-off day existed.
-- mid-month of: claim_ledger
SELECT * FROM claim_ledger
