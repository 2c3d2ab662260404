WITH counts AS (
    SELECT file_id, file_name,
        if(file_name = 'ft_posting_f.csv', count(*), count(DISTINCT line_key)) AS row_count
    FROM $accepted_lines
    GROUP BY file_id, file_name
)
SELECT file_id, table_name, if(first_bad_line IS NULL, 'COMPLETED', 'FAILED') AS status,
    coalesce(row_count, 0) AS rows_processed, first_bad_line,
    'bad lines: ' || bad_lines || ' (' || reasons || ')' AS error_message
FROM $checked_files f
LEFT JOIN counts USING (file_id, file_name)
