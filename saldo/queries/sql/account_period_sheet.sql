WITH held AS (
    SELECT account_rk,
        sum(balance_out_rub) FILTER (on_date = DATE '2017-12-31') AS opening,
        sum(balance_out_rub) FILTER (on_date = DATE '2018-01-31') AS closing,
        count(*) FILTER (on_date >= DATE '2018-01-01') AS day_count
    FROM $account_balance_mart
    GROUP BY ALL
), moved AS (
    SELECT account_rk, sum(debet_amount_rub) AS debit, sum(credit_amount_rub) AS credit,
        count(*) AS day_count
    FROM $account_turnover_mart
    GROUP BY ALL
)
SELECT account_rk, coalesce(opening, 0) AS balance_in_rub, coalesce(debit, 0) AS turn_deb_rub,
    coalesce(credit, 0) AS turn_cre_rub, coalesce(closing, 0) AS balance_out_rub,
    coalesce(moved.day_count, 0) AS turnover_days, coalesce(held.day_count, 0) AS valid_days
FROM held
FULL JOIN moved USING (account_rk)
