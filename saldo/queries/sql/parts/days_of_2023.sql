SELECT DATE '2023-01-01' + n::INTEGER AS calendar_date FROM range(365) t(n)
