WITH days AS (
    SELECT origin, flight_date, count(*) AS n, sum(dep_delay) AS total, avg(dep_delay) AS mean
    FROM {{complete_flights}} WHERE flight_date IS NOT NULL GROUP BY ALL
), disrupted AS (
    SELECT *, (mean - avg(mean) OVER airport) / nullif(stddev_pop(mean) OVER airport, 0) AS z
    FROM days WINDOW airport AS (PARTITION BY origin) QUALIFY z > 2.000001
), beginnings AS (
    SELECT origin, flight_date FROM disrupted EXCEPT SELECT origin, flight_date + 1 FROM disrupted
)
SELECT d.origin, b.flight_date AS first_date, max(d.flight_date) AS last_date,
       count(*)::INT AS num_days, sum(n)::BIGINT AS num_flights, sum(total) / sum(n) AS avg_delay,
       max(z) AS peak_z
FROM disrupted d ASOF JOIN beginnings b ON d.origin = b.origin AND d.flight_date >= b.flight_date
GROUP BY ALL
