-- Secondary approvals with the rows that differ only in percentage and serial number merged.
WITH merged AS (
    SELECT * EXCLUDE (sr_no, applicable_perc), min(sr_no) AS sr_no, count(*) AS merged_rows,
           string_split(coalesce(string_agg(applicable_perc, ','), ''), ',') AS pieces
    FROM scheme_sheets WHERE sheet = 'secondary' GROUP BY ALL
)
SELECT period, scheme_code, sr_no, plan_for, customer_type, start_date, end_date, disbursement_count,
       base_condition_product_level, base_condition_product_list,
       coalesce(array_to_string(list_sort(list_distinct(
           [piece::DOUBLE FOR piece IN pieces IF trim(piece, ' ') SIMILAR TO '\d+(\.\d+)?'])), ','), '')
               AS applicable_perc,
       merged_rows
FROM merged
