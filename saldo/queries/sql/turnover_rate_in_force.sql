WITH rated AS (
    SELECT v.oper_date, v.account_rk, r.reduced_cource, r.data_actual_date AS rate_date
    FROM $posted_versions v
    JOIN md_exchange_rate_d r
        ON r.currency_rk = v.currency_rk
        AND v.oper_date BETWEEN r.data_actual_date AND coalesce(r.data_actual_end_date, 'infinity')
    WHERE r.reduced_cource IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v.oper_date, v.account_rk ORDER BY rate_date DESC) = 1
)
SELECT oper_date AS on_date, account_rk,
    coalesce(sum(amount) FILTER (side = 'C'), 0)::DECIMAL(23, 8) AS credit_amount,
    round(coalesce(sum(amount * coalesce(reduced_cource, 1.0)) FILTER (side = 'C'), 0), 8)
        ::DECIMAL(23, 8) AS credit_amount_rub,
    coalesce(sum(amount) FILTER (side = 'D'), 0)::DECIMAL(23, 8) AS debet_amount,
    round(coalesce(sum(amount * coalesce(reduced_cource, 1.0)) FILTER (side = 'D'), 0), 8)
        ::DECIMAL(23, 8) AS debet_amount_rub,
    rate_date
FROM $posting_sides s
LEFT JOIN rated USING (oper_date, account_rk)
GROUP BY oper_date, account_rk, rate_date
