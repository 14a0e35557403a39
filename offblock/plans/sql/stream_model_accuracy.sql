WITH scored AS (
    SELECT timezone('UTC', departed_at)::DATE AS report_date, dep_delay > 15 AS delayed,
           left(printf('%04d', crs_dep_time), 2)::INT / 4 + distance / 1024 - 5
               - dest_index / 16 > 0 AS predicted
    FROM (SELECT DISTINCT * FROM departure_reports
          WHERE origin = 'JFK' AND COLUMNS(* EXCLUDE (carrier)) IS NOT NULL)
    LEFT JOIN {{destination_index}} USING (dest)
)
SELECT report_date, count(*) FILTER (predicted IS NULL) AS num_unseen,
       count(*) FILTER (delayed AND predicted) AS tp,
       count(*) FILTER (NOT delayed AND NOT predicted) AS tn,
       count(*) FILTER (NOT delayed AND predicted) AS fp,
       count(*) FILTER (delayed AND NOT predicted) AS fn,
       (tp + tn) / greatest(count(predicted), 1) AS accuracy
FROM scored
GROUP BY report_date
