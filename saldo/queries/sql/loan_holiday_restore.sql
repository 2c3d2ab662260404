WITH deals AS MATERIALIZED $reloaded_deals,
products AS MATERIALIZED (
    SELECT cells['product_rk']::BIGINT AS product_rk, cells['product_name'] AS product_name,
        cells['effective_from_date']::DATE AS effective_from_date
    FROM $last_lines
    WHERE file_name = 'product_info.csv'
    UNION ALL
    SELECT product_rk, product_name, effective_from_date
    FROM rd_product
    WHERE 'product_info.csv' NOT IN $accepted_feeds
)
SELECT * FROM (
    WITH rd_deal_info AS (SELECT * FROM deals), rd_product AS (SELECT * FROM products)
    SELECT * FROM $loan_holiday_mart
)
