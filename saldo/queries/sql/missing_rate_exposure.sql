SELECT s.oper_date, v.currency_rk,
    CASE
        WHEN v.account_rk IS NULL THEN 'no_account'
        WHEN r.currency_rk IS NULL THEN 'no_rate'
        ELSE 'null_rate'
    END AS reason,
    count(*) AS side_count, count(DISTINCT s.account_rk) AS account_count,
    coalesce(sum(amount) FILTER (side = 'C'), 0) AS credit_amount,
    coalesce(sum(amount) FILTER (side = 'D'), 0) AS debet_amount
FROM $posting_sides s
LEFT JOIN $posted_versions v ON v.oper_date = s.oper_date AND v.account_rk = s.account_rk
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = v.currency_rk AND r.data_actual_date = s.oper_date
WHERE r.reduced_cource IS NULL AND (v.account_rk IS NULL OR v.currency_code NOT IN ('810', '643'))
GROUP BY ALL
