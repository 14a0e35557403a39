SELECT origin, list_sort(list(DISTINCT dest)) AS destinations,
       count(DISTINCT dest)::INT AS num_destinations
FROM {{complete_flights}}
GROUP BY origin
