-- For each code, its directory row with the lowest id.
SELECT * FROM airports WHERE iata <> ''
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport_id) = 1
