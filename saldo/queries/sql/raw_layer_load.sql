SELECT coalesce(s.deal_rk, cells['deal_rk']::BIGINT) AS deal_rk,
    if('deal_num' IN cells, cells['deal_num'], deal_num) AS deal_num,
    if('deal_name' IN cells, cells['deal_name'], deal_name) AS deal_name,
    if('deal_sum' IN cells, cells['deal_sum']::DECIMAL(38, 8), deal_sum) AS deal_sum,
    if('client_rk' IN cells, cells['client_rk']::BIGINT, client_rk) AS client_rk,
    if('account_rk' IN cells, cells['account_rk']::BIGINT, account_rk) AS account_rk,
    if('agreement_rk' IN cells, cells['agreement_rk']::BIGINT, agreement_rk) AS agreement_rk,
    if('deal_start_date' IN cells, cells['deal_start_date']::DATE, deal_start_date)
        AS deal_start_date,
    if('department_rk' IN cells, cells['department_rk']::BIGINT, department_rk) AS department_rk,
    if('product_rk' IN cells, cells['product_rk']::BIGINT, product_rk) AS product_rk,
    if('deal_type_cd' IN cells, cells['deal_type_cd'], deal_type_cd) AS deal_type_cd,
    coalesce(effective_from_date, cells['effective_from_date']::DATE) AS effective_from_date,
    if('effective_to_date' IN cells, cells['effective_to_date']::DATE, effective_to_date)
        AS effective_to_date,
    CASE
        WHEN s.deal_rk IS NULL THEN 'inserted'
        WHEN cells IS NULL THEN 'kept'
        ELSE 'updated'
    END AS load_action
FROM rd_deal_info s
FULL JOIN (SELECT * FROM $merged_lines WHERE file_name = 'deal_info.csv') d
    ON s.deal_rk = cells['deal_rk']::BIGINT
    AND s.effective_from_date = cells['effective_from_date']::DATE
