SELECT account_rk, prev_date AS effective_date, prev_in AS account_in_sum,
    prev_out AS original_account_out_sum, s.account_in_sum AS corrected_account_out_sum,
    s.effective_date AS next_date
FROM $consecutive_sums s
WHERE s.account_in_sum <> prev_out
