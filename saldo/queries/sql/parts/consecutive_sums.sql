-- Each distinct row of daily sums beside its account's nearest earlier row.
WITH sums AS MATERIALIZED (SELECT DISTINCT * FROM rd_account_balance)
SELECT s.*, p.effective_date AS prev_date,
    p.account_in_sum AS prev_in, p.account_out_sum AS prev_out
FROM sums s
ASOF LEFT JOIN sums p ON s.account_rk = p.account_rk AND s.effective_date > p.effective_date
