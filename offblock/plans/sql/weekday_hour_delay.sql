SELECT origin, day_of_week, dep_hour, count(*) AS num_delayed, avg(dep_delay) AS avg_delay
FROM {{complete_flights}}
WHERE dep_delay > 15
GROUP BY ALL
