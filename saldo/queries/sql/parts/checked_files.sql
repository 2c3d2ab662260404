-- Every file of the load feeds, with its first bad line if it has one.
SELECT file_id, file_name, table_name, min(line_no) AS first_bad_line,
    string_agg(DISTINCT reason, ', ' ORDER BY reason) AS reasons, count(line_no) AS bad_lines
FROM (SELECT DISTINCT file_id, file_name FROM delivery_lines) d
JOIN $feeds f USING (file_name)
LEFT JOIN $delivery_rejects r USING (file_id, file_name)
GROUP BY ALL
