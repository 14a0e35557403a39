WITH legs AS (
    SELECT carrier, origin, dest, due, due + dep_delay AS departed,
           crs_arr_time // 100 * 60 + crs_arr_time % 100 AS planned_clock,
           arr_time // 100 * 60 + arr_time % 100 AS actual_clock
    FROM {{scheduled_flights}}
    WHERE origin <> dest AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 <= 59
      AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 <= 59
), arrivals AS (
    SELECT *, due - 180 + ((planned_clock - due + 180) % 1440 + 1440) % 1440 AS expected,
           departed - 180 + ((actual_clock - departed + 180) % 1440 + 1440) % 1440 AS landed
    FROM legs
)
SELECT a.dest AS airport_code, a.carrier, ((d.due - a.expected) // 30 * 30)::INT AS layover_band,
       count(*) AS num_connections, count(*) FILTER (d.departed - a.landed < 30) AS num_missed,
       avg((d.departed - a.landed < 30)::INT) AS missed_share
FROM arrivals a
JOIN legs d ON d.origin = a.dest AND d.carrier = a.carrier AND d.dest <> a.origin
           AND d.due BETWEEN a.expected + 30 AND a.expected + 179
GROUP BY ALL
