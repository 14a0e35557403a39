SELECT carrier, flight_month, count(*) AS num_delayed, avg(dep_delay) AS avg_delay
FROM {{complete_flights}}
WHERE origin = 'JFK' AND dep_delay > 15
GROUP BY ALL
