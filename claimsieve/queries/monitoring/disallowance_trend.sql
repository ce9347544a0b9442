-- Each distributor's disallowed share from month to month.
-- uses: itemised_ledger
WITH months AS (
    SELECT period, distributor_id, sum(if(shipped_now, amount, 0)) AS claimed,
           sum(wrong_rate + free_goods + wrong_channel + wrong_date + settlement + return_cm + return_pm) AS disallowed,
           if(claimed > 0, 100 * disallowed::DOUBLE / claimed::DOUBLE, NULL) AS disallowed_pct
    FROM itemised_ledger
    WHERE 'Consider' IN (fortnight_flag, monthly_flag) AND distributor_id IS NOT NULL
    GROUP BY period, distributor_id
)
SELECT *,
       (SELECT disallowed_pct FROM months o WHERE o.distributor_id = m.distributor_id
          AND strptime(o.period, '%Y%m') + INTERVAL 1 MONTH = strptime(m.period, '%Y%m')) AS previous_pct,
       (SELECT sum(disallowed) FROM months o WHERE o.distributor_id = m.distributor_id AND o.period <= m.period)
           AS disallowed_to_date,
       (SELECT 1 + count(*) FROM months o WHERE o.period = m.period AND o.disallowed > m.disallowed)::INT AS place
FROM months m
