SELECT *, if(on_date <= DATE '2018-01-15', 1, 2) AS run_no FROM $account_balance_mart
