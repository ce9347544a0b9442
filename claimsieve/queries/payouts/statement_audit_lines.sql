-- Statement lines 14 to 18, for the distributors that stand in a scheme summary.
-- uses: distributor_statement, scheme_summary_fortnight, scheme_summary_monthly
SELECT period, distributor_id, line_no, first_half, second_half
FROM distributor_statement
SEMI JOIN (FROM scheme_summary_fortnight UNION ALL FROM scheme_summary_monthly) USING (period, distributor_id)
WHERE line_no BETWEEN 14 AND 18
