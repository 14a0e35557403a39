SELECT line_id, flight_year, flight_month, day_of_month, day_of_week, dep_time, crs_dep_time,
       arr_time, crs_arr_time, carrier, dep_delay, origin, dest, distance,
       dep_delay > 15 AS dep_delayed, left(printf('%04d', crs_dep_time), 2)::INT AS dep_hour
FROM {{typed_lines}}
WHERE is_valid
