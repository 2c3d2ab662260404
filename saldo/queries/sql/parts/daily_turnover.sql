-- Turnover per account on every day with postings, at the rate that starts on the day.
SELECT s.oper_date AS on_date, s.account_rk,
    coalesce(sum(amount) FILTER (side = 'C'), 0)::DECIMAL(23, 8) AS credit_amount,
    round(coalesce(sum(amount * coalesce(reduced_cource, 1.0)) FILTER (side = 'C'), 0), 8)
        ::DECIMAL(23, 8) AS credit_amount_rub,
    coalesce(sum(amount) FILTER (side = 'D'), 0)::DECIMAL(23, 8) AS debet_amount,
    round(coalesce(sum(amount * coalesce(reduced_cource, 1.0)) FILTER (side = 'D'), 0), 8)
        ::DECIMAL(23, 8) AS debet_amount_rub
FROM $posting_sides s
LEFT JOIN $posted_versions v ON v.oper_date = s.oper_date AND v.account_rk = s.account_rk
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = v.currency_rk AND r.data_actual_date = s.oper_date
GROUP BY s.oper_date, s.account_rk
