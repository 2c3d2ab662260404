SELECT account_rk, balance_out, balance_out_rub
FROM $january_balances
WHERE on_date = DATE '2018-01-31'
