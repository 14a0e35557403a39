SELECT flight_id, correction_id, issued_at, withdrawn, carrier, origin, dest, dep_delay,
       count(DISTINCT correction_id) OVER (PARTITION BY flight_id) AS num_corrections
FROM flight_corrections
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, correction_id DESC) = 1
