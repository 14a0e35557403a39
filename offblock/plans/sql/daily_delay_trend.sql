WITH days AS (
    SELECT origin, flight_date, count(*) AS num_flights,
           count(*) FILTER (dep_delay > 15) AS num_delayed, avg(dep_delay) AS avg_delay,
           sum(dep_delay) AS total
    FROM {{complete_flights}} GROUP BY ALL
)
SELECT d.* EXCLUDE (total), sum(w.num_flights)::BIGINT AS flights_7d,
       sum(w.total) / sum(w.num_flights) AS avg_delay_7d
FROM days d JOIN days w ON d.origin = w.origin AND d.flight_date - w.flight_date BETWEEN 0 AND 6
GROUP BY ALL
