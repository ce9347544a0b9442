-- The claims that the cycle sees, with the first and last day of their run.
-- uses: consolidate_claims, cycle
SELECT c.*, date_trunc('month', ship_date)::DATE AS run_start,
       least(last_day(ship_date), date_trunc('month', ship_date)::DATE + (cycle.last_day - 1)) AS run_end
FROM consolidate_claims c JOIN cycle ON day(ship_date) <= cycle.last_day
