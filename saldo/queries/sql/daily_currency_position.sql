WITH positions AS (
    SELECT on_date, currency_rk,
        coalesce(sum(balance_out) FILTER (char_type = 'А'), 0) AS active_balance,
        coalesce(sum(balance_out) FILTER (char_type = 'П'), 0) AS passive_balance
    FROM $january_balances b
    JOIN $daily_versions v USING (on_date, account_rk)
    GROUP BY ALL
), currencies AS (
    SELECT cells['currency_rk']::BIGINT AS currency_rk, cells['code_iso_char'] AS code_iso_char,
        cells['data_actual_date']::DATE AS first_day,
        coalesce(cells['data_actual_end_date']::DATE, 'infinity') AS final_day
    FROM $merged_lines
    WHERE file_name = 'md_currency_d.csv'
)
SELECT on_date, p.currency_rk, code_iso_char, active_balance, passive_balance,
    active_balance - passive_balance AS net_position,
    coalesce(reduced_cource, 1.0) AS rate, data_actual_date AS rate_date,
    round(net_position * rate, 8)::DECIMAL(38, 8) AS net_position_rub
FROM positions p
LEFT JOIN currencies c ON c.currency_rk = p.currency_rk AND on_date BETWEEN first_day AND final_day
LEFT JOIN md_exchange_rate_d r
    ON r.currency_rk = p.currency_rk
    AND reduced_cource IS NOT NULL
    AND on_date BETWEEN data_actual_date AND coalesce(data_actual_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY on_date, p.currency_rk ORDER BY first_day DESC, data_actual_date DESC
) = 1
