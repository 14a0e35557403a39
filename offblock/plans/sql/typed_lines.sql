-- Every raw line with its typed fields, the first numeric position that fails, and its validity.
WITH split AS (
    SELECT *, string_split(line_text, ',') AS f,
           line_text = arg_min(line_text, line_id) OVER (PARTITION BY file_name) AS is_header
    FROM flight_lines
), trimmed AS (
    SELECT *, [regexp_replace(x, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') FOR x IN f] AS t FROM split
), pieces AS (
    SELECT *,
           [regexp_extract(x, '^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$',
                           ['sign', 'units', 'fraction', 'exponent']) FOR x IN t] AS p
    FROM trimmed
), shifted AS (
    -- The digits, and how many of them stand before the point once the exponent has moved it.
    SELECT *,
           [{sign: x.sign, digits: x.units || x.fraction,
             point: len(x.units) + coalesce(TRY_CAST(x.exponent AS DOUBLE), 0)} FOR x IN p] AS s
    FROM pieces
), numbers AS (
    SELECT *,
           [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END
            FOR x IN t] AS whole,
           [CASE WHEN x.digits <> '' THEN TRY_CAST(
                x.sign || '0'
                || rpad(x.digits, greatest(0, least(x.point, len(x.digits) + 20))::INT, '0')
                AS BIGINT) END
            FOR x IN s] AS cut
    FROM shifted
), typed AS (
    SELECT line_id, file_name, line_text, is_header, f, t, cut,
           whole[1] AS flight_year, whole[2] AS flight_month, whole[3] AS day_of_month,
           whole[4] AS day_of_week, cut[5] AS dep_time, whole[6] AS crs_dep_time,
           cut[7] AS arr_time, whole[8] AS crs_arr_time, f[9] AS carrier, cut[16] AS dep_delay,
           f[17] AS origin, f[18] AS dest, cut[19] AS distance
    FROM numbers
)
SELECT *,
       CASE WHEN flight_year IS NULL THEN 0 WHEN flight_month IS NULL THEN 1
            WHEN day_of_month IS NULL THEN 2 WHEN day_of_week IS NULL THEN 3
            WHEN dep_time IS NULL THEN 4 WHEN crs_dep_time IS NULL THEN 5
            WHEN arr_time IS NULL THEN 6 WHEN crs_arr_time IS NULL THEN 7
            WHEN dep_delay IS NULL THEN 15 WHEN distance IS NULL THEN 18 END AS first_failure,
       first_failure IS NULL AS is_valid
FROM typed
