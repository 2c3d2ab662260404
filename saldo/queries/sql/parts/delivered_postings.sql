SELECT cells['oper_date']::DATE AS oper_date,
    cells['credit_account_rk']::BIGINT AS credit_account_rk,
    cells['debet_account_rk']::BIGINT AS debet_account_rk,
    cells['credit_amount']::DECIMAL(23, 8) AS credit_amount,
    cells['debet_amount']::DECIMAL(23, 8) AS debet_amount
FROM $accepted_lines
WHERE file_name = 'ft_posting_f.csv'
