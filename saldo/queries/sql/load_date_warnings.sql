WITH fields AS MATERIALIZED (
    SELECT f.*, line_key,
        row_number() OVER (
            PARTITION BY file_name, line_key, column_name ORDER BY file_id DESC, line_no DESC
        ) = 1 AS is_final
    FROM $typed_fields f
    JOIN $accepted_lines a USING (file_id, file_name, line_no)
), stored (file_name, line_key, column_name, stored_date) AS (
    SELECT 'md_exchange_rate_d.csv', [currency_rk::VARCHAR, data_actual_date::VARCHAR],
        'data_actual_end_date', data_actual_end_date
    FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s.csv', [ledger_account::VARCHAR, start_date::VARCHAR],
        'end_date', end_date
    FROM md_ledger_account_s
    UNION ALL
    SELECT 'deal_info.csv', [deal_rk::VARCHAR, effective_from_date::VARCHAR],
        unnest(['deal_start_date', 'effective_to_date']),
        unnest([deal_start_date, effective_to_date])
    FROM rd_deal_info
    UNION ALL
    SELECT 'product_info.csv', [effective_from_date::VARCHAR, product_rk::VARCHAR],
        'effective_to_date', effective_to_date
    FROM rd_product
)
SELECT file_id, file_name, line_no, column_name, field_value, is_final, stored_date
FROM fields
LEFT JOIN stored USING (file_name, line_key, column_name)
WHERE field_value IS NOT NULL AND typed IS NULL
