SELECT origin, dep_hour, count(*) AS num_flights, avg((dep_delay > 15)::INT) AS delayed_share,
       avg(dep_delay) AS avg_delay, lag(avg(dep_delay)) OVER so_far AS prev_avg_delay,
       sum(sum(dep_delay)) OVER so_far / sum(count(*)) OVER so_far AS running_avg_delay
FROM {{complete_flights}}
GROUP BY origin, dep_hour
WINDOW so_far AS (PARTITION BY origin ORDER BY dep_hour)
