SELECT dest, count(*) AS num_flights,
       (row_number() OVER (ORDER BY count(*) DESC, dest) - 1)::INT AS dest_index
FROM {{complete_flights}}
WHERE origin = 'JFK'
GROUP BY dest
