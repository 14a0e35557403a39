SELECT origin, dest, count(*) AS num_delayed, avg(dep_delay) AS avg_delay,
       avg(dep_delay::HUGEINT - cut[15]) AS avg_minutes_made_up,
       avg((cut[15] <= 15)::INT) AS on_time_arrival_share
FROM {{typed_lines}}
WHERE is_valid AND dep_delay > 15 AND cut[15] IS NOT NULL
GROUP BY origin, dest
