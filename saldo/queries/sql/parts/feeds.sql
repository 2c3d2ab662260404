-- The nine load feeds, with their columns by type, their keys and their required columns.
SELECT *, dates || bigints || ints || amounts || rates || totals || texts AS feed_columns
FROM (VALUES
    ('ft_posting_f.csv', 'ft_posting_f',
        ['oper_date'], ['credit_account_rk', 'debet_account_rk'], [],
        ['credit_amount', 'debet_amount'], [], [], [],
        [], ['oper_date', 'credit_account_rk', 'debet_account_rk']),
    ('ft_balance_f.csv', 'ft_balance_f',
        ['on_date'], ['account_rk', 'currency_rk'], [], ['balance_out'], [], [], [],
        ['on_date', 'account_rk'], []),
    ('md_account_d.csv', 'md_account_d',
        ['data_actual_date', 'data_actual_end_date'], ['account_rk', 'currency_rk'], [], [], [], [],
        ['account_number', 'char_type', 'currency_code'],
        ['data_actual_date', 'account_rk'],
        ['data_actual_end_date', 'account_number', 'char_type', 'currency_rk', 'currency_code']),
    ('md_currency_d.csv', 'md_currency_d',
        ['data_actual_date', 'data_actual_end_date'], ['currency_rk'], [], [], [], [],
        ['currency_code', 'code_iso_char'],
        ['currency_rk', 'data_actual_date'], []),
    ('md_exchange_rate_d.csv', 'md_exchange_rate_d',
        ['data_actual_date', 'data_actual_end_date'], ['currency_rk'], [],
        [], ['reduced_cource'], [], ['code_iso_num'],
        ['data_actual_date', 'currency_rk'], []),
    ('md_ledger_account_s.csv', 'md_ledger_account_s',
        ['start_date', 'end_date'], ['ledger_account'],
        ['section_number', 'ledger1_account', 'is_resident', 'is_reserve', 'is_reserved', 'is_loan',
            'is_reserved_assets', 'is_overdue', 'is_interest', 'is_rub_only'],
        [], [], [],
        ['chapter', 'chapter_name', 'section_name', 'subsection_name', 'ledger1_account_name',
            'ledger_account_name', 'characteristic', 'pair_account', 'min_term', 'min_term_measure',
            'max_term', 'max_term_measure', 'ledger_acc_full_name_translit', 'is_revaluation',
            'is_correct'],
        ['ledger_account', 'start_date'], []),
    ('deal_info.csv', 'rd_deal_info',
        ['deal_start_date', 'effective_from_date', 'effective_to_date'],
        ['deal_rk', 'client_rk', 'account_rk', 'agreement_rk', 'department_rk', 'product_rk'], [],
        [], [], ['deal_sum'], ['deal_num', 'deal_name', 'deal_type_cd'],
        ['deal_rk', 'effective_from_date'], []),
    ('product_info.csv', 'rd_product',
        ['effective_from_date', 'effective_to_date'], ['product_rk'], [], [], [], [],
        ['product_name'],
        ['product_rk', 'effective_from_date'], []),
    ('dict_currency.csv', 'dict_currency',
        ['effective_from_date', 'effective_to_date'], [], [], [], [], [],
        ['currency_cd', 'currency_name'],
        ['currency_cd', 'effective_from_date'], [])
) t(file_name, table_name, dates, bigints, ints, amounts, rates, totals, texts, key_columns,
    also_required)
