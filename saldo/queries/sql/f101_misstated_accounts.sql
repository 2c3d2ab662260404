WITH counted AS (
    SELECT s.*, count(r.account_rk) AS times_counted, (times_counted - 1)::INTEGER AS extra
    FROM $account_period_sheet s
    LEFT JOIN (SELECT account_rk FROM $report_account_scope) r USING (account_rk)
    GROUP BY s.account_rk, balance_in_rub, turn_deb_rub, turn_cre_rub, balance_out_rub,
        turnover_days, valid_days
)
SELECT account_rk, times_counted,
    balance_in_rub * extra AS balance_in_excess, turn_deb_rub * extra AS turn_deb_excess,
    turn_cre_rub * extra AS turn_cre_excess, balance_out_rub * extra AS balance_out_excess
FROM counted
WHERE [balance_in_excess, turn_deb_excess, turn_cre_excess, balance_out_excess] <> [0, 0, 0, 0]
