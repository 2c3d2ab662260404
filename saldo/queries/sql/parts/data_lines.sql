-- Data lines with their fields and their header's names.
WITH split AS MATERIALIZED $split_lines
SELECT l.file_id, l.file_name, l.line_no, l.line_text, l.fields,
    [lower(f) FOR f IN h.fields] AS names,
    coalesce(len(l.fields) <> len(h.fields), true) AS is_malformed
FROM split l
LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (file_id, file_name)
WHERE l.line_no > 1
