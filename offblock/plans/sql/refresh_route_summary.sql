WITH corrected AS (
    SELECT origin, dest, count(*) AS traffic, avg(distance) AS avg_distance,
           avg(dep_delay) AS avg_delay
    FROM {{merge_flight_corrections}}
    WHERE COLUMNS(* EXCLUDE (tail_num, correction_id)) IS NOT NULL
    GROUP BY ALL
)
SELECT origin, dest, coalesce(b.traffic, 0) AS traffic_before, coalesce(a.traffic, 0) AS traffic,
       a.avg_distance, a.avg_delay
FROM {{route_delay_stats}} b FULL JOIN corrected a USING (origin, dest)
