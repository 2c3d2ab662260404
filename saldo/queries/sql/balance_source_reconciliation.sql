WITH mart AS (
    SELECT account_rk, currency_rk, balance_out
    FROM $january_balances b
    JOIN $daily_versions v USING (on_date, account_rk)
    WHERE on_date = DATE '2018-01-31'
), compared AS (
    SELECT account_rk, m.currency_rk, s.currency_rk AS source_currency_rk,
        m.balance_out AS carried_balance, s.balance_out AS source_balance,
        CASE
            WHEN m.account_rk IS NULL THEN 'source_only'
            WHEN s.account_rk IS NULL THEN 'mart_only'
            WHEN s.balance_out IS NULL THEN 'source_null'
            WHEN m.currency_rk <> s.currency_rk THEN 'currency_differs'
            WHEN m.balance_out = s.balance_out THEN 'matched'
            ELSE 'balance_differs'
        END AS status
    FROM mart m
    FULL JOIN (SELECT * FROM ft_balance_extract WHERE on_date = DATE '2018-01-31') s
        USING (account_rk)
)
SELECT * EXCLUDE (status),
    if(status IN ('matched', 'balance_differs'), carried_balance - source_balance, NULL)
        ::DECIMAL(38, 8) AS difference,
    status
FROM compared
