-- Per feed and key, a map with each column's value from the last line that brings the column.
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, line_key) AS lines_applied,
        unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS typed
    FROM $accepted_lines
), last_entries AS (
    SELECT *
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY file_name, line_key, column_name ORDER BY file_id DESC, line_no DESC
    ) = 1
)
SELECT file_name, line_key, lines_applied, map_from_entries(list((column_name, typed))) AS cells
FROM last_entries
GROUP BY ALL
