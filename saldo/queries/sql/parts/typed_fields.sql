-- Every field read as a date and, in the load feeds, as its column's type, written back as text.
WITH readings AS (
    SELECT *,
        if(regexp_full_match(field_value, '\d{4}-\d\d-\d\d') AND field_value[:4] <> '0000',
            TRY_CAST(field_value AS DATE), NULL) AS iso,
        if(regexp_full_match(field_value, '\d\d\.\d\d\.\d{4}') AND field_value[7:] <> '0000',
            try_strptime(field_value, '%d.%m.%Y')::DATE, NULL) AS dotted,
        replace(replace(field_value, ' ', ''), ',', '.') AS cleaned,
        if(regexp_full_match(cleaned, '[+-]?\d+'), cleaned, NULL) AS whole,
        if(regexp_full_match(cleaned, '[+-]?\d+(\.\d+)?'), cleaned, NULL) AS fraction
    FROM $delivery_records
)
SELECT file_id, file_name, line_no, column_name, field_value, iso, dotted,
    list_contains(amounts || rates || totals, column_name) AS is_amount,
    is_amount OR list_contains(bigints || ints, column_name) AS is_number,
    list_contains(key_columns, column_name) AS is_key,
    CASE
        WHEN list_contains(dates, column_name) THEN coalesce(iso, dotted)::VARCHAR
        WHEN list_contains(bigints, column_name) THEN TRY_CAST(whole AS BIGINT)::VARCHAR
        WHEN list_contains(ints, column_name) THEN TRY_CAST(whole AS INTEGER)::VARCHAR
        WHEN list_contains(amounts, column_name) THEN TRY_CAST(fraction AS DECIMAL(23, 8))::VARCHAR
        WHEN list_contains(rates, column_name) THEN TRY_CAST(fraction AS DECIMAL(14, 6))::VARCHAR
        WHEN list_contains(totals, column_name) THEN TRY_CAST(fraction AS DECIMAL(38, 8))::VARCHAR
        ELSE field_value
    END AS typed
FROM readings
LEFT JOIN $feeds f USING (file_name)
