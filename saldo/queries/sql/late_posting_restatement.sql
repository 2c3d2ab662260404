WITH known AS MATERIALIZED (
    SELECT * FROM ft_posting_f WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2018-02-01'
)
SELECT on_date, account_rk,
    o.balance_out AS old_balance_out, n.balance_out AS new_balance_out,
    o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub AS new_balance_out_rub
FROM (WITH ft_posting_f AS (SELECT * FROM known) SELECT * FROM $january_balances) o
JOIN $january_balances n USING (on_date, account_rk)
WHERE o.balance_out <> n.balance_out OR o.balance_out_rub <> n.balance_out_rub
