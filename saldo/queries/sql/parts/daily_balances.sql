-- Balances through February 2018, one day after the other, under both rules for unknown types.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT v.on_date, v.account_rk, v.char_type,
        coalesce(t.debet_amount - t.credit_amount, 0) AS net,
        coalesce(t.debet_amount_rub - t.credit_amount_rub, 0) AS net_rub
    FROM $daily_versions v
    LEFT JOIN $daily_turnover t ON t.on_date = v.on_date AND t.account_rk = v.account_rk
), carried AS (
    SELECT DATE '2017-12-31' AS on_date, account_rk, NULL::VARCHAR AS char_type,
        balance_out, balance_out_rub,
        balance_out AS passive_balance_out, balance_out_rub AS passive_balance_out_rub
    FROM (SELECT DISTINCT account_rk FROM moves) a
    LEFT JOIN $opening_balance_seed s USING (account_rk)
    UNION ALL
    SELECT c.on_date + 1, c.account_rk, m.char_type,
        CASE m.char_type
            WHEN 'А' THEN coalesce(c.balance_out, 0) + net
            WHEN 'П' THEN coalesce(c.balance_out, 0) - net
            ELSE 0 END,
        CASE m.char_type
            WHEN 'А' THEN coalesce(c.balance_out_rub, 0) + net_rub
            WHEN 'П' THEN coalesce(c.balance_out_rub, 0) - net_rub
            ELSE 0 END,
        coalesce(c.passive_balance_out, 0) + if(m.char_type = 'А', net, -net),
        coalesce(c.passive_balance_out_rub, 0) + if(m.char_type = 'А', net_rub, -net_rub)
    FROM carried c
    LEFT JOIN moves m ON m.account_rk = c.account_rk AND m.on_date = c.on_date + 1
    WHERE c.on_date < DATE '2018-02-28'
)
SELECT * FROM carried WHERE char_type IS NOT NULL
