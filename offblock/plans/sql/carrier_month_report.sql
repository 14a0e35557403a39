SELECT flight_month, avg(dep_delay) FILTER (carrier = 'AA') AS aa,
       avg(dep_delay) FILTER (carrier = 'UA') AS ua, avg(dep_delay) FILTER (carrier = 'US') AS us
FROM {{ingest_flight_files}}
WHERE origin = 'JFK' AND dep_delayed
GROUP BY flight_month
