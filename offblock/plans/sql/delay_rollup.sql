SELECT grouping(origin, carrier, flight_month)::INT AS total_level, origin, carrier, flight_month,
       count(*) AS num_flights, count(*) FILTER (dep_delay > 15) AS num_delayed,
       avg(dep_delay) AS avg_delay, avg(dep_delay) FILTER (dep_delay > 15) AS avg_delay_when_delayed
FROM {{complete_flights}}
GROUP BY CUBE (origin, carrier, flight_month)
HAVING count(*) > 0
