WITH RECURSIVE moves AS MATERIALIZED (
    SELECT DISTINCT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM ft_posting_f
    WHERE debet_amount > 0
), chains AS (
    SELECT payee, oper_date, 1 AS move_count
    FROM moves
    WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION
    SELECT m.payee, min(m.oper_date), c.move_count + 1
    FROM chains c
    JOIN moves m ON m.payer = c.payee AND m.oper_date > c.oper_date
    GROUP BY m.payee, c.move_count
)
SELECT payee AS account_rk, min(oper_date) AS first_date, min(move_count) AS min_moves
FROM chains
WHERE payee IN (SELECT account_rk FROM md_account_d)
GROUP BY payee
