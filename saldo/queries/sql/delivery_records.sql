SELECT file_id, file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS field_no,
    unnest(names) AS column_name, unnest(fields) AS field_value
FROM $data_lines
WHERE NOT is_malformed
