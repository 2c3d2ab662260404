SELECT effective_date, department_rk, currency_cd, count(DISTINCT account_rk) AS account_count,
    count(*) FILTER (was_corrected) AS corrected_count,
    coalesce(sum(c.account_in_sum), 0) AS opening_total,
    coalesce(sum(c.account_out_sum), 0) AS closing_total,
    coalesce(sum(c.account_in_sum - o.account_in_sum), 0) AS correction_total
FROM $balance_update_in_sum c
JOIN (SELECT DISTINCT * FROM rd_account_balance) o USING (account_rk, effective_date)
JOIN (SELECT DISTINCT * FROM rd_account) a USING (account_rk)
GROUP BY ALL
