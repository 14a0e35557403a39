SELECT first_flight_id, last_flight_id, num_copies, carrier, origin, dest
FROM (SELECT * EXCLUDE (flight_id), min(flight_id) AS first_flight_id,
             max(flight_id) AS last_flight_id, count(*) AS num_copies
      FROM flights GROUP BY ALL)
WHERE num_copies > 1
