SELECT account_rk, effective_date, account_in_sum, prev_date, prev_out AS prev_account_out_sum,
    (account_in_sum - prev_out)::DECIMAL(38, 8) AS difference
FROM $consecutive_sums
WHERE account_in_sum <> prev_out
