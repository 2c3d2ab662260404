-- The lines of accepted files, each with its key and a map of the columns that it brings.
SELECT file_id, file_name, line_no,
    list(typed ORDER BY column_name) FILTER (is_key) AS line_key,
    map_from_entries(list((column_name, typed))) AS cells
FROM $typed_fields t
SEMI JOIN (SELECT * FROM $checked_files WHERE first_bad_line IS NULL) a USING (file_id, file_name)
GROUP BY ALL
