SELECT carrier, count(*) AS num_flights, avg((dep_delay > 15)::INT) AS delayed_share,
       avg(dep_delay) AS avg_delay,
       avg(dep_delay) FILTER (dep_delay > 15) AS avg_delay_when_delayed,
       avg(usual) AS expected_delay, rank() OVER (ORDER BY delayed_share)::INT AS place
FROM (SELECT *, avg(dep_delay) OVER (PARTITION BY origin, flight_year, flight_month) AS usual
      FROM {{complete_flights}})
GROUP BY carrier
