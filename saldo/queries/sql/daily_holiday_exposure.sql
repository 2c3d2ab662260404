WITH paused AS (
    SELECT DISTINCT calendar_date AS on_date, deal_rk
    FROM $days_of_2023 c
    JOIN rd_loan_holiday
        ON calendar_date BETWEEN loan_holiday_start_date AND coalesce(
            loan_holiday_fact_finish_date, loan_holiday_finish_date,
            loan_holiday_last_possible_date, 'infinity'
        )
), exposed AS (
    SELECT on_date, d.*
    FROM paused p
    JOIN rd_deal_info d
        ON d.deal_rk = p.deal_rk
        AND on_date BETWEEN effective_from_date AND coalesce(effective_to_date, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY on_date, d.deal_rk ORDER BY effective_from_date DESC
    ) = 1
)
SELECT on_date, product_rk, count(*) AS deal_count, count(DISTINCT client_rk) AS client_count,
    coalesce(sum(deal_sum), 0) AS deal_total
FROM exposed
GROUP BY ALL
