WITH origins AS (
    SELECT origin, count(*) AS num_flights, avg(dep_delay) AS avg_delay
    FROM (SELECT DISTINCT * FROM departure_reports) WHERE dep_delay IS NOT NULL GROUP BY origin
)
SELECT airport_id, origin, lat, lng, num_flights, avg_delay,
       1 / (1 + exp((avg(avg_delay) OVER () - avg_delay)
                    / nullif(stddev_pop(avg_delay) OVER (), 0))) AS score
FROM origins JOIN airports ON origin = iata AND iata <> ''
