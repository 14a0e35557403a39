WITH origins AS (
    SELECT flight_year, flight_month, origin, count(*) AS num_flights, avg(dep_delay) AS avg_delay
    FROM {{complete_flights}} GROUP BY ALL
)
SELECT flight_year, flight_month, airport_id, origin, num_flights, avg_delay,
       1 / (1 + exp((avg(avg_delay) OVER peers - avg_delay)
                    / nullif(stddev_pop(avg_delay) OVER peers, 0))) AS score,
       floor(20 * score)::INT AS color_bucket,
       4000 * num_flights
           / nullif(max(num_flights) OVER peers - min(num_flights) OVER peers, 0) AS marker_size
FROM origins JOIN airports ON origin = iata AND iata <> ''
WINDOW peers AS (PARTITION BY flight_year, flight_month)
