SELECT on_date, left(account_number, 5) AS ledger_account, char_type AS characteristic,
    count(*) AS account_count,
    coalesce(sum(debet_amount_rub), 0) AS debet_amount_rub,
    coalesce(sum(credit_amount_rub), 0) AS credit_amount_rub,
    sum(balance_out_rub) AS balance_out_rub
FROM $january_balances b
JOIN $daily_versions v USING (on_date, account_rk)
LEFT JOIN $account_turnover_mart t USING (on_date, account_rk)
GROUP BY ALL
