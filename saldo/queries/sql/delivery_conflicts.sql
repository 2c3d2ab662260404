WITH entries AS (
    SELECT *, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS typed
    FROM $accepted_lines
    WHERE file_name <> 'ft_posting_f.csv'
), compared AS (
    SELECT *, count(DISTINCT typed) OVER (PARTITION BY file_name, line_key, column_name) AS variants
    FROM entries
)
SELECT table_name, array_to_string(line_key, ' ') AS row_key,
    count(DISTINCT (file_id, line_no)) AS line_count,
    list(DISTINCT column_name ORDER BY column_name) FILTER (variants > 1) AS conflicting_columns,
    max(file_id) AS file_id, last(line_no ORDER BY file_id, line_no) AS line_no
FROM compared
JOIN $feeds f USING (file_name)
GROUP BY table_name, line_key
HAVING max(variants) > 1
