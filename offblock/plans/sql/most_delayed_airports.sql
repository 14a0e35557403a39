SELECT row_number() OVER (ORDER BY avg(dep_delay) DESC, origin)::INT AS place, origin,
       count(*) AS num_flights, count(*) FILTER (dep_delay > 15) AS num_delayed,
       avg(dep_delay) AS avg_delay
FROM {{complete_flights}}
GROUP BY origin
QUALIFY place <= 10
