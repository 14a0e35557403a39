WITH files AS (
    SELECT file_name, count(*) AS num_records,
           [string_split(x, ',') FOR x IN min_by(line_text, line_id, 2)] AS opening
    FROM flight_lines GROUP BY file_name
), fields AS (
    SELECT *, generate_subscripts(opening[1], 1) AS place FROM files
)
SELECT file_name, (place - 1)::INT AS field_position, opening[1][place] AS field_name,
       opening[2][place] AS example_value, len(opening[2])::INT AS num_fields, num_records
FROM fields
