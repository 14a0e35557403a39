SELECT floor(x / 250000)::INT AS cell_x, floor(y / 250000)::INT AS cell_y,
       count(DISTINCT origin) AS num_airports, count(*) AS num_flights,
       count(*) FILTER (dep_delay > 15) AS num_delayed, avg(dep_delay) AS avg_delay
FROM {{complete_flights}}
JOIN (SELECT * FROM {{primary_airports}}, LATERAL {{map_position}}) ON origin = iata
WHERE lng BETWEEN -130 AND -60 AND lat BETWEEN 22 AND 50
GROUP BY ALL
