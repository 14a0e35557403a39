WITH scheduled AS (
    SELECT origin, dep_delay,
           flight_date + to_hours(crs_dep_time // 100) + to_minutes(crs_dep_time % 100) AS due
    FROM {{complete_flights}}
    WHERE flight_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 <= 59
), crowded AS (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY due
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
        EXCLUDE CURRENT ROW) AS nearby_departures
    FROM scheduled
)
SELECT origin, nearby_departures, count(*) AS num_flights,
       count(*) FILTER (dep_delay > 15) AS num_delayed, avg(dep_delay) AS avg_delay
FROM crowded
GROUP BY ALL
