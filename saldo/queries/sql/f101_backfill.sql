WITH balances AS MATERIALIZED (
    SELECT on_date, account_rk, balance_out_rub FROM $opening_balance_seed
    UNION ALL
    SELECT on_date, account_rk, balance_out_rub FROM $daily_balances
), contributions AS (
    SELECT s.*,
        coalesce(o.balance_out_rub, 0) AS opening, coalesce(c.balance_out_rub, 0) AS closing,
        coalesce(sum(t.debet_amount_rub), 0) AS debit,
        coalesce(sum(t.credit_amount_rub), 0) AS credit
    FROM $report_scopes s
    LEFT JOIN balances o ON o.account_rk = s.account_rk AND o.on_date = from_date - 1
    LEFT JOIN balances c ON c.account_rk = s.account_rk AND c.on_date = to_date
    LEFT JOIN $daily_turnover t
        ON t.account_rk = s.account_rk AND t.on_date BETWEEN from_date AND to_date
    GROUP BY ALL
)
SELECT * FROM $summed_contributions
