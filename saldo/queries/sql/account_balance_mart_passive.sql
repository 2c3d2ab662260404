SELECT * FROM $opening_balance_seed
UNION ALL
SELECT on_date, account_rk, passive_balance_out, passive_balance_out_rub
FROM $daily_balances
WHERE on_date <= DATE '2018-01-31'
