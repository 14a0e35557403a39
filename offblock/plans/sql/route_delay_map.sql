WITH routes AS (
    SELECT origin, dest, count(*) AS traffic, avg(dep_delay) AS avg_delay
    FROM {{ingest_flight_files}} GROUP BY ALL
), places AS (
    SELECT * FROM {{load_airport_file}}, LATERAL {{map_position}}
)
SELECT o.line_id AS origin_line_id, d.line_id AS dest_line_id, origin, dest, traffic, avg_delay,
       1 / (1 + exp((avg(avg_delay) OVER () - avg_delay)
                    / nullif(stddev_pop(avg_delay) OVER (), 0))) AS score,
       floor(30 * score)::INT AS color_bucket,
       o.x AS origin_x, o.y AS origin_y, d.x AS dest_x, d.y AS dest_y
FROM routes JOIN places o ON origin = o.iata JOIN places d ON dest = d.iata
