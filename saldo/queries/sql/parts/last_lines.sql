-- Per feed and key, the last accepted line.
SELECT *
FROM $accepted_lines
QUALIFY row_number() OVER (PARTITION BY file_name, line_key ORDER BY file_id DESC, line_no DESC) = 1
