WITH delivered AS MATERIALIZED $accepted_lines,
stored AS MATERIALIZED (
    SELECT 'ft_posting_f.csv' AS file_name, NULL::VARCHAR[] AS line_key FROM ft_posting_f
    UNION ALL
    SELECT 'ft_balance_f.csv', [account_rk::VARCHAR, on_date::VARCHAR] FROM ft_balance_f
    UNION ALL
    SELECT 'md_account_d.csv', [account_rk::VARCHAR, data_actual_date::VARCHAR] FROM md_account_d
    UNION ALL
    SELECT 'md_exchange_rate_d.csv', [currency_rk::VARCHAR, data_actual_date::VARCHAR]
    FROM md_exchange_rate_d
    UNION ALL
    SELECT 'md_ledger_account_s.csv', [ledger_account::VARCHAR, start_date::VARCHAR]
    FROM md_ledger_account_s
), sizes AS (
    SELECT file_name, count(*) FILTER (is_new) AS lines_read,
        count(DISTINCT line_key) FILTER (is_new) AS keys_read,
        count(*) FILTER (NOT is_new) AS stored_rows, count(DISTINCT line_key) AS all_keys
    FROM (
        SELECT file_name, line_key, true AS is_new FROM delivered
        UNION ALL
        SELECT file_name, line_key, false FROM stored
    )
    GROUP BY ALL
), verdicts AS (
    SELECT file_name, count(*) FILTER (first_bad_line IS NULL) AS accepted,
        count(first_bad_line) AS failed
    FROM $checked_files
    GROUP BY ALL
)
SELECT table_name, coalesce(accepted, 0) AS files_accepted, coalesce(failed, 0) AS files_failed,
    coalesce(lines_read, 0) AS rows_read,
    if(table_name = 'ft_posting_f', rows_read, coalesce(keys_read, 0)) AS rows_processed,
    coalesce(stored_rows, 0) AS rows_before,
    CASE
        WHEN table_name <> 'ft_posting_f' THEN coalesce(all_keys, 0)
        WHEN files_accepted > 0 THEN rows_read
        ELSE rows_before
    END AS rows_after
FROM $feeds f
LEFT JOIN verdicts USING (file_name)
LEFT JOIN sizes USING (file_name)
WHERE table_name[:3] IN ('ft_', 'md_')
