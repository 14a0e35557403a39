SELECT flight_id, crs_dep_time, left(printf('%04d', crs_dep_time), 2)::INT AS dep_hour FROM flights
