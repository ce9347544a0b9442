-- The brand map, normalised.
SELECT DISTINCT trim(regexp_replace(lower(COLUMNS(*)), '[^a-z0-9]+', ' ', 'g'), ' ') FROM brand_map
