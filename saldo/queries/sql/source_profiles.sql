WITH starts AS (
    SELECT 'deal_info' AS source, effective_from_date AS first_day FROM rd_deal_info
    UNION ALL
    SELECT 'loan_holiday', effective_from_date FROM rd_loan_holiday
    UNION ALL
    SELECT 'product', effective_from_date FROM rd_product
    UNION ALL
    SELECT 'loan_holiday_info', effective_from_date FROM $loan_holiday_mart
)
SELECT table_name, count(source) AS row_count,
    min(first_day) AS min_date, max(first_day) AS max_date,
    count(DISTINCT first_day) AS unique_dates,
    365 - count(DISTINCT first_day) FILTER (year(first_day) = 2023) AS missing_dates
FROM (VALUES ('deal_info'), ('loan_holiday'), ('product'), ('loan_holiday_info')) t(table_name)
LEFT JOIN starts ON source = table_name
GROUP BY table_name
