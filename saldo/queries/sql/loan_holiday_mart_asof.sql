WITH named AS (
    SELECT d.deal_rk, d.effective_from_date, d.effective_to_date, client_rk, deal_sum, d.product_rk,
        product_name, p.effective_from_date AS product_from_date
    FROM rd_deal_info d
    LEFT JOIN rd_product p
        ON p.product_rk = d.product_rk AND p.effective_from_date <= d.effective_from_date
        AND coalesce(p.effective_to_date, 'infinity') >= d.effective_from_date
    QUALIFY rank() OVER (
        PARTITION BY d.deal_rk, d.effective_from_date ORDER BY p.effective_from_date DESC
    ) = 1
)
SELECT d.*, h.effective_from_date AS holiday_from_date, loan_holiday_type_cd,
    loan_holiday_start_date, loan_holiday_finish_date, loan_holiday_fact_finish_date,
    loan_holiday_finish_flg
FROM named d
LEFT JOIN rd_loan_holiday h
    ON h.deal_rk = d.deal_rk AND h.effective_from_date <= d.effective_from_date
    AND coalesce(h.effective_to_date, 'infinity') >= d.effective_from_date
QUALIFY rank() OVER (
    PARTITION BY d.deal_rk, d.effective_from_date ORDER BY h.effective_from_date DESC
) = 1
