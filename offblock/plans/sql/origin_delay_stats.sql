SELECT origin, count(*) AS num_flights, avg(dep_delay) AS avg_delay
FROM {{complete_flights}}
GROUP BY origin
