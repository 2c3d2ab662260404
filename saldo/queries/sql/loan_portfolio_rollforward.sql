WITH months AS (
    SELECT DISTINCT last_day(calendar_date) AS month_end,
        date_trunc('month', calendar_date)::DATE - 1 AS eve
    FROM $days_of_2023
), books AS MATERIALIZED (
    SELECT on_date, deal_rk, product_rk, coalesce(deal_sum, 0) AS amount
    FROM (SELECT eve AS on_date FROM months UNION SELECT month_end FROM months) d
    JOIN rd_deal_info
        ON on_date BETWEEN effective_from_date AND coalesce(effective_to_date, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY on_date, deal_rk ORDER BY effective_from_date DESC) = 1
), paired AS (
    SELECT coalesce(o.month_end, c.month_end) AS month_end,
        coalesce(o.product_rk, c.product_rk) AS product_rk, o.amount AS opening, c.amount AS closing
    FROM (SELECT * FROM books JOIN months ON on_date = eve) o
    FULL JOIN (SELECT * FROM books JOIN months ON on_date = month_end) c
        ON o.month_end = c.month_end
        AND o.deal_rk = c.deal_rk
        AND o.product_rk IS NOT DISTINCT FROM c.product_rk
)
SELECT month_end, product_rk,
    count(opening) AS opening_count, coalesce(sum(opening), 0) AS opening_sum,
    coalesce(sum(closing) FILTER (opening IS NULL), 0) AS added_sum,
    coalesce(sum(opening) FILTER (closing IS NULL), 0) AS removed_sum,
    coalesce(sum(closing - opening), 0) AS changed_sum,
    count(closing) AS closing_count, coalesce(sum(closing), 0) AS closing_sum
FROM paired
GROUP BY ALL
