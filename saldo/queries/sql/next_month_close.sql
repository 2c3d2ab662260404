WITH RECURSIVE postings AS MATERIALIZED (
    SELECT *, NULL::TIMESTAMP AS loaded_at FROM $delivered_postings
    UNION ALL
    SELECT * FROM ft_posting_f WHERE 'ft_posting_f.csv' NOT IN $accepted_feeds
),
accounts AS MATERIALIZED $stream_account_upsert,
rates AS MATERIALIZED $merged_rates,
chart AS MATERIALIZED $ledger_partial_upsert,
january_close AS MATERIALIZED (SELECT * FROM $january_balances WHERE on_date = DATE '2018-01-31'),
turnover AS MATERIALIZED (
    WITH ft_posting_f AS (SELECT * FROM postings),
        md_account_d AS (SELECT * FROM accounts),
        md_exchange_rate_d AS (SELECT * FROM rates)
    SELECT * FROM $daily_turnover WHERE on_date BETWEEN DATE '2018-02-01' AND DATE '2018-02-28'
),
in_force AS MATERIALIZED (
    WITH md_account_d AS (SELECT * FROM accounts) SELECT * FROM $daily_versions
),
scopes AS MATERIALIZED (
    WITH md_account_d AS (SELECT * FROM accounts), md_ledger_account_s AS (SELECT * FROM chart)
    SELECT * FROM $report_scopes WHERE from_date = DATE '2018-02-01'
),
february AS (
    SELECT DATE '2018-01-31' AS on_date, account_rk, coalesce(balance_out_rub, 0) AS balance
    FROM (SELECT DISTINCT account_rk FROM scopes) a
    LEFT JOIN january_close USING (account_rk)
    UNION ALL
    SELECT f.on_date + 1, f.account_rk,
        CASE v.char_type
            WHEN 'А' THEN balance + coalesce(debet_amount_rub - credit_amount_rub, 0)
            WHEN 'П' THEN balance - coalesce(debet_amount_rub - credit_amount_rub, 0)
            ELSE 0 END
    FROM february f
    LEFT JOIN in_force v ON v.account_rk = f.account_rk AND v.on_date = f.on_date + 1
    LEFT JOIN turnover t ON t.account_rk = f.account_rk AND t.on_date = f.on_date + 1
    WHERE f.on_date < DATE '2018-02-28'
),
contributions AS (
    SELECT s.*, o.balance AS opening, c.balance AS closing,
        coalesce(sum(t.debet_amount_rub), 0) AS debit,
        coalesce(sum(t.credit_amount_rub), 0) AS credit
    FROM scopes s
    JOIN february o ON o.account_rk = s.account_rk AND o.on_date = from_date - 1
    JOIN february c ON c.account_rk = s.account_rk AND c.on_date = to_date
    LEFT JOIN turnover t ON t.account_rk = s.account_rk
    GROUP BY ALL
)
SELECT * FROM $f101_report
UNION ALL
SELECT * FROM $summed_contributions
