-- The approved and disallowed share of each scheme's claims.
-- uses: itemised_ledger
SELECT period, scheme_code, sum(if(shipped_now, amount, 0)) AS claimed,
       sum(wrong_rate + free_goods + wrong_channel + wrong_date + settlement + return_cm + return_pm) AS disallowed,
       claimed - disallowed AS approved,
       if(claimed > 0, 100 * approved::DOUBLE / claimed::DOUBLE, NULL) AS approved_pct,
       if(claimed > 0, 100 * disallowed::DOUBLE / claimed::DOUBLE, NULL) AS disallowed_pct,
       claimed > 0 AND disallowed * 50 > claimed AS investigate
FROM itemised_ledger
WHERE 'Consider' IN (fortnight_flag, monthly_flag)
GROUP BY period, scheme_code
