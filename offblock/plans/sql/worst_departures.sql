SELECT origin,
       row_number() OVER (PARTITION BY origin ORDER BY dep_delay DESC, flight_id)::INT AS place,
       flight_id, flight_year, flight_month, day_of_month, crs_dep_time, carrier, dest, dep_delay
FROM {{complete_flights}}
QUALIFY place <= 5
