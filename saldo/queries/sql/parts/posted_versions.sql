-- The version in force for every day and account with a posting.
SELECT s.oper_date, a.*
FROM (SELECT DISTINCT oper_date, account_rk FROM $posting_sides) s
JOIN md_account_d a
    ON a.account_rk = s.account_rk
    AND s.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
QUALIFY row_number() OVER (PARTITION BY oper_date, s.account_rk ORDER BY data_actual_date DESC) = 1
