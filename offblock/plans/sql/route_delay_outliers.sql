SELECT flight_id, origin, dest, dep_delay, avg(dep_delay) OVER route AS route_avg_delay,
       (dep_delay - route_avg_delay) / nullif(stddev_pop(dep_delay) OVER route, 0) AS z_score
FROM {{complete_flights}}
WINDOW route AS (PARTITION BY origin, dest)
QUALIFY abs(z_score) > 3.000001
