SELECT file_id, file_name, column_name, count(typed) AS valid_count,
    count(*) FILTER (field_value IS NULL) AS empty_count,
    count(field_value) FILTER (typed IS NULL) AS invalid_count,
    coalesce(sum(typed::DECIMAL(38, 8)), 0) AS total,
    min(typed::DECIMAL(38, 8)) AS min_value, max(typed::DECIMAL(38, 8)) AS max_value
FROM $typed_fields
WHERE is_amount
GROUP BY ALL
