-- What is claimed only after its payout window has ended.
-- uses: consolidate_claims
SELECT period, half, distributor_id, count(*) AS claim_count, count(*) FILTER (days_late > 0) AS late_count,
       coalesce(sum(amount) FILTER (days_late > 0), 0) AS late_amount,
       coalesce(max(days_late) FILTER (days_late > 0), 0)::INT AS max_days_late
FROM (
    SELECT *, if(day(ship_date) <= 14, 1, 2) AS half,
           received_at::DATE - if(half = 1, make_date(year(ship_date), month(ship_date), 14), last_day(ship_date))
               AS days_late
    FROM consolidate_claims
)
GROUP BY period, half, distributor_id
