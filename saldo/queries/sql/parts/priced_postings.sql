-- Every posting with the currency, ledger account, rate and ruble amount of both sides.
WITH versions AS MATERIALIZED $posted_versions
SELECT p.oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    c.currency_rk AS credit_currency_rk, d.currency_rk AS debet_currency_rk,
    coalesce(cr.reduced_cource, 1.0) AS credit_rate, coalesce(dr.reduced_cource, 1.0) AS debet_rate,
    round(credit_amount * credit_rate, 8)::DECIMAL(23, 8) AS credit_amount_rub,
    round(debet_amount * debet_rate, 8)::DECIMAL(23, 8) AS debet_amount_rub,
    left(c.account_number, 5) AS credit_ledger_account,
    left(d.account_number, 5) AS debet_ledger_account
FROM ft_posting_f p
LEFT JOIN versions c ON c.oper_date = p.oper_date AND c.account_rk = credit_account_rk
LEFT JOIN versions d ON d.oper_date = p.oper_date AND d.account_rk = debet_account_rk
LEFT JOIN md_exchange_rate_d cr
    ON cr.currency_rk = c.currency_rk AND cr.data_actual_date = p.oper_date
LEFT JOIN md_exchange_rate_d dr
    ON dr.currency_rk = d.currency_rk AND dr.data_actual_date = p.oper_date
