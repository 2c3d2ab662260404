WITH remaining AS MATERIALIZED (
    SELECT * FROM ft_posting_f WHERE loaded_at < TIMESTAMP '2018-01-30 00:00:00'
)
SELECT *, 1 AS run_no FROM $account_turnover_mart WHERE on_date < DATE '2018-01-25'
UNION ALL
SELECT *, 2
FROM (WITH ft_posting_f AS (SELECT * FROM remaining) SELECT * FROM $account_turnover_mart)
WHERE on_date >= DATE '2018-01-25'
