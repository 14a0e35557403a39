SELECT origin, to_timestamp(floor(epoch(departed_at) / 3600) * 3600) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS num_flights,
       count(*) FILTER (dep_delay > 15) AS num_delayed, avg(dep_delay) AS avg_delay,
       max(dep_delay) AS max_delay
FROM (SELECT DISTINCT * FROM departure_reports)
WHERE origin IS NOT NULL AND dep_delay IS NOT NULL AND received_at <= departed_at + INTERVAL 6 HOURS
GROUP BY origin, window_start
