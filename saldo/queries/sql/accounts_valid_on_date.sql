SELECT *, count(*) OVER (PARTITION BY account_rk) AS covering_versions
FROM md_account_d
WHERE DATE '2018-01-15' BETWEEN data_actual_date AND data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
