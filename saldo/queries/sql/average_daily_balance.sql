-- Going through text gives the double that is nearest to the exact sum.
SELECT account_rk, count(*) AS valid_days,
    sum(balance_out_rub)::VARCHAR::DOUBLE / count(*) AS avg_balance_rub,
    min(balance_out_rub) AS min_balance_rub, max(balance_out_rub) AS max_balance_rub,
    first(on_date ORDER BY balance_out_rub DESC, on_date) AS peak_date
FROM $january_balances
GROUP BY account_rk
