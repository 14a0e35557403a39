WITH mornings AS (
    SELECT origin, day_of_week = 1 AS monday, count(*) AS n, avg(dep_delay) AS mean,
           var_samp(dep_delay) AS variance
    FROM {{complete_flights}}
    WHERE crs_dep_time BETWEEN 500 AND 1159 AND day_of_week BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT origin, coalesce(m.n, 0) AS monday_flights, coalesce(o.n, 0) AS other_flights,
       m.mean AS monday_avg_delay, o.mean AS other_avg_delay,
       (m.mean - o.mean) / nullif(sqrt(m.variance / m.n + o.variance / o.n), 0) AS t_statistic
FROM (SELECT * FROM mornings WHERE monday) m
FULL JOIN (SELECT * FROM mornings WHERE NOT monday) o USING (origin)
