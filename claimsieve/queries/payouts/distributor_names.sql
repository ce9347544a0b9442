-- The name of each distributor.
SELECT distributor_id, min(distributor_name) AS distributor_name FROM branches GROUP BY distributor_id
