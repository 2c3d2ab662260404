WITH findings AS (
    SELECT file_id, line_no,
        bool_or(is_number AND field_value IS NOT NULL AND typed IS NULL) AS has_bad_number,
        list(column_name) FILTER (typed IS NOT NULL) AS filled
    FROM $typed_fields
    GROUP BY ALL
)
SELECT file_id, file_name, line_no,
    CASE
        WHEN is_malformed THEN 'malformed'
        WHEN list_unique(names) < len(names) OR NOT list_has_all(feed_columns, names) THEN 'header'
        WHEN has_bad_number THEN 'number'
        WHEN NOT list_has_all(coalesce(filled, []), key_columns || also_required) THEN 'required'
    END AS reason,
    line_text
FROM $data_lines l
JOIN $feeds f USING (file_name)
LEFT JOIN findings USING (file_id, line_no)
WHERE reason IS NOT NULL
