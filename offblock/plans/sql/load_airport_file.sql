WITH raw AS (
    SELECT line_id, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS f
    FROM airport_lines
    WHERE line_id > (SELECT min(line_id) FROM airport_lines)
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), texts AS (
    SELECT line_id,
           [nullif(nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, ''),
                   '\N') FOR x IN f] AS t
    FROM raw
), numbers AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN t] AS whole,
           [CASE WHEN regexp_full_match(
                          x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN t] AS finite
    FROM texts
)
SELECT line_id, whole[1] AS airport_id, t[2] AS airport_name, t[3] AS city, t[4] AS country,
       t[5] AS iata, t[6] AS icao, finite[7] AS lat, finite[8] AS lng, whole[9] AS alt,
       finite[10] AS tzone, t[11] AS dst, t[12] AS tz
FROM numbers
WHERE whole[1] IS NOT NULL
