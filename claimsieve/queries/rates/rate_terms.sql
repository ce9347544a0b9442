-- The terms that the rate audit prices by.
-- uses: priced_terms
SELECT * FROM priced_terms WHERE scheme_type IS NOT NULL AND valid_from IS NOT NULL AND valid_to IS NOT NULL
