-- The rows and ruble total of each day of the two daily marts and of the report.
SELECT table_name, on_date, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(38, 8) AS amount_rub
FROM (
    SELECT 'dm_account_turnover_f' AS table_name, on_date, debet_amount_rub AS amount
    FROM $account_turnover_mart
    UNION ALL
    SELECT 'dm_account_balance_f', on_date, balance_out_rub FROM $account_balance_mart
    UNION ALL
    SELECT 'dm_f101_round_f', to_date, balance_out_total FROM $f101_report
)
GROUP BY ALL
