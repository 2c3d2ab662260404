WITH all_keys AS (
    SELECT 'dm_client' AS table_name, client_rk AS key_rk, effective_from_date AS key_date
    FROM dm_client
    UNION ALL
    SELECT 'rd_loan_holiday', deal_rk, effective_from_date FROM rd_loan_holiday
    UNION ALL
    SELECT 'rd_account_balance', account_rk, effective_date FROM rd_account_balance
    UNION ALL
    SELECT 'rd_account', account_rk, NULL FROM rd_account
)
SELECT table_name, key_rk, key_date, count(*) AS row_count,
    key_rk IS NULL OR (key_date IS NULL AND table_name <> 'rd_account') AS has_null
FROM all_keys
GROUP BY table_name, key_rk, key_date
HAVING row_count > 1 OR has_null
