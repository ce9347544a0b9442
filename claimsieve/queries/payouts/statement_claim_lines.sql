-- Statement lines 1 to 13.
-- uses: claim_ledger
WITH offered AS (
    SELECT period, distributor_id, amount, unnest(range(1, 14))::INT AS line_no, day(ship_date) <= 14 AS early,
           if(day(ship_date) <= 14, fortnight_remark, monthly_remark) AS remark,
           strftime(ship_date, '%Y%m') = period AS shipped_now
    FROM claim_ledger WHERE distributor_id IS NOT NULL
), counted AS (
    SELECT *, shipped_now AND (line_no = 1 OR (if(line_no <= 7, amount > 0, amount < 0) AND
        CASE if(line_no <= 7, line_no, line_no - 6)
            WHEN 2 THEN remark = 'Not Consider - Site Plan'
            WHEN 3 THEN remark IN ('Not Consider-PPD', 'Not Consider-CPC', 'Not Consider-Ullage',
                'Not Consider - Key Account')
            WHEN 4 THEN remark IN ('Not Consider - Productivity', 'Not Consider - GB')
            WHEN 5 THEN remark = 'Not Consider-MR-I-Adaptive'
            WHEN 6 THEN remark = 'Not Consider - Laundry Plan'
            WHEN 7 THEN remark = if(early, 'Not Consider - Multi Brand Scheme', 'Multi Brand Scheme') END)) AS counts
    FROM offered
)
SELECT period, distributor_id, line_no, sum(if(counts AND early, amount, 0)) AS first_half,
       sum(if(counts AND NOT early, amount, 0)) AS second_half
FROM counted
GROUP BY ALL
