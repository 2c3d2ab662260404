SELECT account_rk, effective_date, account_in_sum AS original_account_in_sum,
    prev_out AS corrected_account_in_sum, account_out_sum,
    (account_in_sum - prev_out)::DECIMAL(38, 8) AS difference
FROM $consecutive_sums
WHERE account_in_sum <> prev_out
