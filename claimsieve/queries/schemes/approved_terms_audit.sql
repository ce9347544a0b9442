-- The terms of claimed schemes that only the approval sheets or only the master state.
-- uses: consolidate_claims, effective_master, typed_dates
WITH approvals AS (
    SELECT s.*, starts.meant AS first_day, ends.meant AS last_day
    FROM scheme_sheets s
    LEFT JOIN typed_dates starts ON starts.typed = s.start_date
    LEFT JOIN typed_dates ends ON ends.typed = s.end_date
    WHERE sheet IN ('primary', 'secondary')
), audited AS (
    SELECT period, scheme_code, sum(amount) AS claimed
    FROM consolidate_claims SEMI JOIN approvals USING (period, scheme_code)
    SEMI JOIN effective_master USING (scheme_code)
    GROUP BY period, scheme_code
), approved_values AS (
    SELECT period, scheme_code, 'rate' AS term, piece::DOUBLE::VARCHAR AS value
    FROM (SELECT *, trim(unnest(string_split(applicable_perc, ',')), ' ') AS piece FROM approvals)
    WHERE piece SIMILAR TO '\d+(\.\d+)?'
    UNION SELECT period, scheme_code, 'product',
                 upper(trim(unnest(string_split(base_condition_product_list, ',')), ' '))
    FROM approvals
    UNION SELECT period, scheme_code, 'level', upper(trim(base_condition_product_level, ' ')) FROM approvals
    UNION SELECT period, scheme_code, 'start', first_day::VARCHAR FROM approvals
    UNION SELECT period, scheme_code, 'end', last_day::VARCHAR FROM approvals
), master_values AS (
    SELECT scheme_code, 'rate' AS term, rate::DOUBLE::VARCHAR AS value FROM effective_master
    UNION SELECT scheme_code, 'product', upper(trim(member, ' ')) FROM effective_master
    UNION SELECT scheme_code, 'level', upper(trim(level_type, ' ')) FROM effective_master
    UNION SELECT scheme_code, 'start', valid_from::VARCHAR FROM effective_master
    UNION SELECT scheme_code, 'end', valid_to::VARCHAR FROM effective_master
), approved AS (
    SELECT period, scheme_code, term, value, claimed FROM audited JOIN approved_values USING (period, scheme_code)
), priced AS (
    SELECT period, scheme_code, term, value, claimed FROM audited JOIN master_values USING (scheme_code)
)
SELECT period, scheme_code, term, value, only_in, claimed FROM (
    SELECT *, 'approval' AS only_in FROM (FROM approved EXCEPT FROM priced)
    UNION ALL
    SELECT *, 'master' FROM (FROM priced EXCEPT FROM approved)
) WHERE value <> ''
