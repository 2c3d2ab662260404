SELECT account_rk, effective_date,
    if(s.account_in_sum <> prev_out, prev_out, s.account_in_sum) AS account_in_sum, account_out_sum,
    coalesce(s.account_in_sum <> prev_out, false) AS was_corrected
FROM $consecutive_sums s
