SELECT *
FROM $daily_balances
WHERE on_date <= DATE '2018-01-31'
    AND (balance_out <> passive_balance_out OR balance_out_rub <> passive_balance_out_rub)
