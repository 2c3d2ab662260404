SELECT file_id, file_name, column_name, count(iso) AS iso_count, count(dotted) AS dotted_count,
    count(*) FILTER (field_value IS NULL) AS empty_count,
    count(field_value) FILTER (iso IS NULL AND dotted IS NULL) AS invalid_count,
    min(coalesce(iso, dotted)) AS min_date, max(coalesce(iso, dotted)) AS max_date
FROM $typed_fields
WHERE contains(column_name, 'date') OR contains(column_name, 'data')
GROUP BY ALL
