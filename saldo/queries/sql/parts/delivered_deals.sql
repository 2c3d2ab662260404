-- The deals as a full reload would leave them.
SELECT cells['deal_rk']::BIGINT AS deal_rk, cells['deal_num'] AS deal_num,
    cells['deal_name'] AS deal_name, cells['deal_sum']::DECIMAL(38, 8) AS deal_sum,
    cells['client_rk']::BIGINT AS client_rk, cells['account_rk']::BIGINT AS account_rk,
    cells['agreement_rk']::BIGINT AS agreement_rk,
    cells['deal_start_date']::DATE AS deal_start_date,
    cells['department_rk']::BIGINT AS department_rk, cells['product_rk']::BIGINT AS product_rk,
    cells['deal_type_cd'] AS deal_type_cd,
    cells['effective_from_date']::DATE AS effective_from_date,
    coalesce(cells['effective_to_date']::DATE, DATE '2099-12-31') AS effective_to_date
FROM $last_lines
WHERE file_name = 'deal_info.csv'
