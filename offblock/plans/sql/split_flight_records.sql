SELECT line_id, file_name, string_split(line_text, ',') AS field_values,
       len(field_values)::INT AS num_fields
FROM flight_lines
QUALIFY line_text <> arg_min(line_text, line_id) OVER (PARTITION BY file_name)
