-- The last day of a month that a run sees. The month-end run sees all of them.
SELECT 31 AS last_day
