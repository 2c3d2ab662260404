WITH negative AS (
    SELECT *, lag(on_date) OVER (PARTITION BY account_rk ORDER BY on_date) AS previous_date
    FROM $january_balances
    WHERE balance_out < 0
), numbered AS (
    SELECT *,
        count(*) FILTER (previous_date IS DISTINCT FROM on_date - 1)
            OVER (PARTITION BY account_rk ORDER BY on_date) AS spell
    FROM negative
)
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*) AS day_count,
    min(balance_out) AS lowest_balance
FROM numbered
GROUP BY account_rk, spell
