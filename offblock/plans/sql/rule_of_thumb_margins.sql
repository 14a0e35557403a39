-- JFK's complete flights with their label and their log-odds by the rule of thumb.
SELECT f.*, (dep_delay > 15)::INT AS label,
       dep_hour / 4 + distance / 1024 - 5 - dest_index / 16 AS margin
FROM {{complete_flights}} f JOIN {{destination_index}} USING (dest)
WHERE origin = 'JFK'
