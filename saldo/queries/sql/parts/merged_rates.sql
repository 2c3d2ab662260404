-- The rates after the delivered ones are merged in.
SELECT coalesce(data_actual_date, cells['data_actual_date']::DATE) AS data_actual_date,
    coalesce(currency_rk, cells['currency_rk']::BIGINT) AS currency_rk,
    if('reduced_cource' IN cells, cells['reduced_cource']::DECIMAL(14, 6), reduced_cource)
        AS reduced_cource
FROM md_exchange_rate_d s
FULL JOIN (SELECT * FROM $merged_lines WHERE file_name = 'md_exchange_rate_d.csv') d
    ON s.data_actual_date = cells['data_actual_date']::DATE
    AND s.currency_rk = cells['currency_rk']::BIGINT
