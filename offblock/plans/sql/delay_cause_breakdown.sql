WITH causes AS (
    SELECT origin, unnest(cut[25:29]) AS lost,
           unnest(['carrier', 'weather', 'air_traffic', 'security', 'late_aircraft']) AS cause
    FROM {{typed_lines}} WHERE is_valid
)
SELECT origin, cause, count(*) AS num_flights, sum(lost)::DOUBLE AS minutes,
       sum(lost) / sum(sum(lost)) OVER (PARTITION BY origin) AS share_of_minutes
FROM causes
WHERE lost > 0
GROUP BY origin, cause
