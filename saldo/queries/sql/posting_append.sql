SELECT oper_date, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_appended, count(*) AS rows_after,
    coalesce(sum(credit_amount), 0) AS credit_total, coalesce(sum(debet_amount), 0) AS debet_total
FROM (
    SELECT oper_date, credit_amount, debet_amount, false AS is_new FROM ft_posting_f
    UNION ALL
    SELECT oper_date, credit_amount, debet_amount, true FROM $delivered_postings
)
GROUP BY oper_date
