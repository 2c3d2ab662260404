WITH matches AS (
    SELECT effective_from_date,
        (
            SELECT count(*) FROM rd_loan_holiday h
            WHERE h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
        ) AS holidays,
        EXISTS (SELECT 1 FROM rd_loan_holiday h WHERE h.deal_rk = d.deal_rk) AS any_holiday,
        EXISTS (
            SELECT 1 FROM rd_product p
            WHERE p.product_rk = d.product_rk AND p.effective_from_date = d.effective_from_date
        ) AS has_product,
        EXISTS (SELECT 1 FROM rd_product p WHERE p.product_rk = d.product_rk) AS any_product
    FROM rd_deal_info d
)
SELECT effective_from_date, count(*) AS deal_versions,
    count(*) FILTER (holidays > 0) AS with_holiday, count(*) FILTER (holidays > 1) AS multiplied,
    count(*) FILTER (holidays = 0 AND any_holiday) AS holiday_other_date,
    count(*) FILTER (has_product) AS with_product,
    count(*) FILTER (any_product AND NOT has_product) AS product_other_date,
    sum(greatest(holidays, 1))::BIGINT AS mart_rows
FROM matches
GROUP BY effective_from_date
