SELECT line_id, file_name, line_text,
       CASE WHEN is_header THEN 'header' WHEN len(f) < 19 THEN 'short'
            WHEN t[first_failure + 1] IN ('', 'NA') THEN 'missing_value'
            ELSE 'bad_number' END AS reason,
       CASE WHEN NOT is_header AND len(f) >= 19 THEN first_failure END AS bad_position
FROM {{typed_lines}}
WHERE NOT is_valid
