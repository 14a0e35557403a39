SELECT (place - 1)::INT AS field_position, count(*) AS num_present,
       count(*) FILTER (v = '') AS num_empty, count(*) FILTER (v = 'NA') AS num_na,
       count(*) FILTER (regexp_full_match(v, '[+-]?[0-9]+')) AS num_integer,
       count(DISTINCT v) AS num_distinct, max(length(v))::INT AS max_length
FROM (SELECT unnest(field_values) AS v, generate_subscripts(field_values, 1) AS place
      FROM {{split_flight_records}})
GROUP BY place
