WITH closing_rates AS (
    SELECT currency_rk, arg_max(reduced_cource, data_actual_date) AS closing_rate
    FROM md_exchange_rate_d
    WHERE data_actual_date <= DATE '2018-01-31' AND reduced_cource IS NOT NULL
    GROUP BY currency_rk
)
SELECT account_rk, currency_rk, balance_out, balance_out_rub, closing_rate,
    round(balance_out * closing_rate, 8)::DECIMAL(38, 8) AS revalued_rub,
    revalued_rub - balance_out_rub AS difference
FROM $january_balances b
JOIN $daily_versions v USING (on_date, account_rk)
LEFT JOIN closing_rates USING (currency_rk)
WHERE on_date = DATE '2018-01-31' AND currency_code NOT IN ('810', '643')
