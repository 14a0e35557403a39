SELECT flight_id, arr_time, crs_arr_time, crs_dep_time, day_of_week, day_of_month, dep_delay,
       dep_time, dest
FROM {{complete_flights}}
WHERE origin = 'JFK'
