SELECT b.on_date, b.account_rk, b.balance_out,
    round(b.balance_out * coalesce(r.reduced_cource, 1.0), 8)::DECIMAL(23, 8) AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = b.currency_rk AND r.data_actual_date = b.on_date
WHERE b.on_date = DATE '2017-12-31'
