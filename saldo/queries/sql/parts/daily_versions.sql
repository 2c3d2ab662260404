-- The version in force for every account and day of January and February 2018.
SELECT d.on_date, a.*
FROM (SELECT DATE '2018-01-01' + n::INTEGER AS on_date FROM range(59) t(n)) d
JOIN md_account_d a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY d.on_date, a.account_rk ORDER BY data_actual_date DESC) = 1
