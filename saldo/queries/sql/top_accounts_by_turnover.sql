WITH totals AS (
    SELECT left(account_number, 5) AS ledger_account, account_rk,
        sum(debet_amount_rub + credit_amount_rub) AS turnover_rub
    FROM $account_turnover_mart t
    JOIN $daily_versions v USING (on_date, account_rk)
    GROUP BY ALL
)
SELECT ledger_account,
    row_number() OVER (PARTITION BY ledger_account ORDER BY turnover_rub DESC, account_rk)
        ::INTEGER AS place_no,
    account_rk, turnover_rub,
    sum(turnover_rub) OVER (PARTITION BY ledger_account) AS ledger_turnover_rub
FROM totals
QUALIFY place_no <= 10
