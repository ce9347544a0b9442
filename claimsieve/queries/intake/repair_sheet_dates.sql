-- The sheets with real dates beside the typed ones.
-- uses: typed_dates
SELECT scheme_code, period, sheet, disbursement_count, s.start_date AS start_text, s.end_date AS end_text,
       starts.meant AS start_date, ends.meant AS end_date
FROM scheme_sheets s
LEFT JOIN typed_dates starts ON starts.typed = s.start_date
LEFT JOIN typed_dates ends ON ends.typed = s.end_date
