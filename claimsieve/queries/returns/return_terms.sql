-- The terms that the return audit prices by.
-- uses: priced_terms
SELECT * FROM priced_terms WHERE feed = 'main'
