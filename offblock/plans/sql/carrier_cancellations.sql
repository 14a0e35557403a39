SELECT f[9] AS carrier, count(*) AS num_scheduled, count(*) FILTER (f[24] = '1') AS num_diverted,
       count(*) FILTER (f[22] = '1') AS num_cancelled,
       count(*) FILTER (f[22:23] = ['1', 'A']) AS by_carrier,
       count(*) FILTER (f[22:23] = ['1', 'B']) AS by_weather,
       count(*) FILTER (f[22:23] = ['1', 'C']) AS by_air_traffic,
       count(*) FILTER (f[22:23] = ['1', 'D']) AS by_security,
       num_cancelled / num_scheduled AS cancelled_share
FROM (SELECT string_split(line_text, ',') AS f FROM flight_lines)
WHERE f[22] IN ('0', '1') AND f[24] IN ('0', '1')
GROUP BY f[9]
