SELECT chapter, ledger_account, characteristic, balance_in_total,
    CASE characteristic
        WHEN 'А' THEN turn_deb_total - turn_cre_total
        WHEN 'П' THEN turn_cre_total - turn_deb_total
    END::DECIMAL(38, 8) AS net_turnover,
    balance_out_total,
    balance_out_total - balance_in_total - net_turnover AS difference,
    CASE
        WHEN difference IS NULL THEN 'unknown_type'
        WHEN difference = 0 THEN 'balanced'
        ELSE 'unbalanced'
    END AS status
FROM $f101_report
