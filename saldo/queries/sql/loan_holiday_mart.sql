SELECT d.deal_rk, d.effective_from_date, d.effective_to_date, agreement_rk, client_rk,
    department_rk, d.product_rk, product_name, deal_type_cd, deal_start_date, deal_name,
    deal_num AS deal_number, deal_sum, h.* EXCLUDE (deal_rk, effective_from_date, effective_to_date)
FROM rd_deal_info d
LEFT JOIN rd_loan_holiday h USING (deal_rk, effective_from_date)
LEFT JOIN rd_product p USING (product_rk, effective_from_date)
