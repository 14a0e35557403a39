SELECT origin, dest, count(*) AS traffic, avg(distance) AS avg_distance, avg(dep_delay) AS avg_delay
FROM {{complete_flights}}
GROUP BY origin, dest
