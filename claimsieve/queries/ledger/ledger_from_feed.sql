-- The ledger of April 2024, which does not depend on where its invoice headers are kept.
-- uses: claim_ledger
SELECT * FROM claim_ledger WHERE period = '202404'
