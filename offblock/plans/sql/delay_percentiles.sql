SELECT origin, count(*) AS num_flights, min(dep_delay) AS min_delay,
       quantile_cont(dep_delay::DOUBLE, 0.5) AS p50, quantile_cont(dep_delay::DOUBLE, 0.9) AS p90,
       quantile_cont(dep_delay::DOUBLE, 0.99) AS p99, max(dep_delay) AS max_delay
FROM {{complete_flights}}
GROUP BY origin
