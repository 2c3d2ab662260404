SELECT account_rk, coalesce(currency_name, '-1') AS currency_name, department_rk, effective_date,
    account_in_sum, account_out_sum
FROM $balance_update_in_sum s
JOIN rd_account USING (account_rk)
LEFT JOIN $currency_dictionary_load c USING (currency_cd)
