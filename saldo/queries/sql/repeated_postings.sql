SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    count(*) AS row_count, count(DISTINCT loaded_at) AS load_count,
    (epoch_us(max(loaded_at)) - epoch_us(min(loaded_at))) // 1000000 AS spread_seconds
FROM ft_posting_f
GROUP BY ALL
HAVING count(*) > 1
