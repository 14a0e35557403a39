WITH origins AS (
    SELECT origin, count(*) AS num_flights, avg(dep_delay) AS avg_delay
    FROM {{ingest_flight_files}} GROUP BY origin
)
SELECT line_id AS airport_line_id, origin, airport_name, lat, lng, num_flights, avg_delay,
       1 / (1 + exp((avg(avg_delay) OVER () - avg_delay)
                    / nullif(stddev_pop(avg_delay) OVER (), 0))) AS score,
       floor(20 * score)::INT AS color_bucket,
       4000 * num_flights
           / nullif(max(num_flights) OVER () - min(num_flights) OVER (), 0) AS marker_size,
       x, y, num_flights > 60000 AND origin <> 'HNL' AS labelled
FROM origins JOIN (SELECT * FROM {{load_airport_file}}, LATERAL {{map_position}}) ON origin = iata
