SELECT origin, dest, count(*) FILTER (flight_year = 2007) AS traffic_2007,
       count(*) FILTER (flight_year = 2008) AS traffic_2008,
       avg(dep_delay) FILTER (flight_year = 2007) AS avg_delay_2007,
       avg(dep_delay) FILTER (flight_year = 2008) AS avg_delay_2008,
       avg_delay_2008 - avg_delay_2007 AS delay_change,
       CASE WHEN min(flight_year) = 2008 THEN 'opened' WHEN max(flight_year) = 2007 THEN 'dropped'
            ELSE 'continued' END AS route_status
FROM {{complete_flights}}
WHERE flight_year IN (2007, 2008)
GROUP BY origin, dest
