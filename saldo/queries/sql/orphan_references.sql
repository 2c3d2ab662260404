WITH referring AS (
    SELECT 'ft_posting_f' AS table_name, 'credit_account_rk' AS column_name,
        'md_account_d' AS target, credit_account_rk AS id
    FROM ft_posting_f
    UNION ALL
    SELECT 'ft_posting_f', 'debet_account_rk', 'md_account_d', debet_account_rk FROM ft_posting_f
    UNION ALL
    SELECT 'ft_balance_f', 'account_rk', 'md_account_d', account_rk FROM ft_balance_f
    UNION ALL
    SELECT 'rd_deal_info', 'account_rk', 'rd_account', account_rk FROM rd_deal_info
    UNION ALL
    SELECT 'rd_account_balance', 'account_rk', 'rd_account', account_rk FROM rd_account_balance
    UNION ALL
    SELECT 'rd_deal_info', 'client_rk', 'dm_client', client_rk FROM rd_deal_info
    UNION ALL
    SELECT 'rd_deal_info', 'product_rk', 'rd_product', product_rk FROM rd_deal_info
    UNION ALL
    SELECT 'rd_loan_holiday', 'deal_rk', 'rd_deal_info', deal_rk FROM rd_loan_holiday
), existing AS (
    SELECT 'md_account_d' AS target, account_rk AS id FROM md_account_d
    UNION SELECT 'rd_account', account_rk FROM rd_account
    UNION SELECT 'dm_client', client_rk FROM dm_client
    UNION SELECT 'rd_product', product_rk FROM rd_product
    UNION SELECT 'rd_deal_info', deal_rk FROM rd_deal_info
)
SELECT table_name, column_name, id AS missing_rk, count(*) AS row_count
FROM referring
ANTI JOIN existing USING (target, id)
WHERE id IS NOT NULL
GROUP BY ALL
