WITH split AS MATERIALIZED $split_lines,
headers AS (
    SELECT *, [lower(f) FOR f IN fields IF f IS NOT NULL] AS names
    FROM split
    WHERE line_no = 1 AND fields IS NOT NULL
), sizes AS (
    SELECT file_id, file_name, count(*) FILTER (line_no > 1) AS data_lines FROM split GROUP BY ALL
)
SELECT file_id, file_name, separator, starts_with(line_text, chr(65279)) AS has_bom,
    len(fields)::INTEGER AS column_count, data_lines,
    list_sort([c FOR c IN feed_columns IF NOT list_contains(names, c)]) AS missing_columns,
    list_sort(list_distinct([c FOR c IN names IF NOT list_contains(feed_columns, c)]))
        AS unknown_columns
FROM headers
JOIN sizes USING (file_id, file_name)
JOIN $feeds f USING (file_name)
