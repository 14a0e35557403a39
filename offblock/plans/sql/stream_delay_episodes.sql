WITH delayed AS (
    SELECT *, lag(departed_at) OVER (PARTITION BY origin ORDER BY departed_at) AS previous
    FROM (SELECT DISTINCT * FROM departure_reports)
    WHERE dep_delay > 15 AND origin IS NOT NULL AND departed_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (departed_at > previous + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY origin ORDER BY departed_at) AS episode
    FROM delayed
)
SELECT origin, min(departed_at) AS first_departed_at, max(departed_at) AS last_departed_at,
       count(*) AS num_delayed, TRY_CAST(sum(dep_delay) AS BIGINT) AS total_delay,
       max(dep_delay) AS max_delay
FROM numbered
GROUP BY origin, episode
