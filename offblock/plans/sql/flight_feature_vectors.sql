SELECT flight_id, dest_index, (dep_delay > 15)::DOUBLE AS label,
       [flight_year, flight_month, day_of_month, day_of_week, dep_hour, distance]::DOUBLE[]
           || [(i = dest_index)::DOUBLE FOR i IN range(width)] AS features
FROM {{complete_flights}}
JOIN (SELECT *, count(*) OVER () AS width FROM {{destination_index}}) USING (dest)
WHERE origin = 'JFK'
