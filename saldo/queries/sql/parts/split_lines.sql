-- Headers and data lines with their fields, which are null where a quote is out of place.
WITH texts AS (
    SELECT l.*, if(contains(h.line_text, ';'), ';', ',') AS separator,
        if(l.line_no = 1, regexp_replace(l.line_text, '^\x{FEFF}', ''), l.line_text) AS content,
        '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS one_field
    FROM delivery_lines l
    LEFT JOIN (SELECT * FROM delivery_lines WHERE line_no = 1) h USING (file_id, file_name)
    WHERE ends_with(l.file_name, '.csv') AND l.line_no >= 1
)
SELECT file_id, file_name, line_no, line_text, separator,
    CASE WHEN regexp_full_match(content || separator, '(?:' || one_field || ')*') THEN [
        nullif(trim(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ' '), '')
        FOR f IN regexp_extract_all(content || separator, one_field, 1)
    ] END AS fields
FROM texts
WHERE trim(content, ' ') <> ''
