WITH both_sides AS (
    SELECT false AS is_new, * FROM {{complete_flights}}
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM {{ingest_flight_files}}
), observed AS (
    SELECT origin, is_new,
           unnest(['flight_year', 'flight_month', 'day_of_month', 'day_of_week', 'dep_hour',
                   'distance', 'dest', 'dep_delayed']) AS variable_name,
           unnest([flight_year, flight_month, day_of_month, day_of_week, dep_hour,
                   distance, dest_number, (dep_delay > 15)::INT]) AS number
    FROM (SELECT *, dense_rank() OVER (ORDER BY dest) AS dest_number FROM both_sides)
), counted AS (
    SELECT origin, variable_name, number,
           count(*) FILTER (NOT is_new) AS archived, count(*) FILTER (is_new) AS delivered
    FROM observed
    GROUP BY ALL
), summed AS (
    SELECT *, sum(archived) OVER whole AS all_archived, sum(delivered) OVER whole AS all_delivered,
           sum(archived) OVER rising AS archived_so_far,
           sum(delivered) OVER rising AS delivered_so_far
    FROM counted
    WINDOW whole AS (PARTITION BY origin, variable_name),
           rising AS (PARTITION BY origin, variable_name ORDER BY number)
)
SELECT origin, variable_name, all_archived::BIGINT AS num_archive, all_delivered::BIGINT AS num_new,
       sum(if(archived = 0, delivered, 0))::BIGINT AS num_unseen,
       CASE WHEN all_archived = 0 OR all_delivered = 0 THEN NULL
            WHEN variable_name IN ('dest', 'dep_delayed')
            THEN sum(abs(archived / all_archived - delivered / all_delivered)) / 2
            ELSE max(abs(archived_so_far / all_archived - delivered_so_far / all_delivered))
       END AS drift
FROM summed
GROUP BY origin, variable_name, all_archived, all_delivered
