SELECT coalesce(s.on_date, cells['on_date']::DATE) AS on_date,
    coalesce(s.account_rk, cells['account_rk']::BIGINT) AS account_rk,
    if('currency_rk' IN cells, cells['currency_rk']::BIGINT, currency_rk) AS currency_rk,
    if('balance_out' IN cells, cells['balance_out']::DECIMAL(23, 8), balance_out) AS balance_out,
    coalesce(lines_applied, 0) AS lines_applied, s.on_date IS NOT NULL AS was_stored
FROM ft_balance_f s
FULL JOIN (SELECT * FROM $merged_lines WHERE file_name = 'ft_balance_f.csv') d
    ON s.on_date = cells['on_date']::DATE AND s.account_rk = cells['account_rk']::BIGINT
