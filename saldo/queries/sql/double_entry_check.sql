SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    CASE
        WHEN credit_amount IS NULL OR debet_amount IS NULL THEN 'null_amount'
        WHEN credit_account_rk = debet_account_rk THEN 'same_account'
        WHEN credit_currency_rk IS NULL OR debet_currency_rk IS NULL THEN 'account_not_open'
        WHEN credit_currency_rk = debet_currency_rk AND credit_amount <> debet_amount THEN 'unequal'
    END AS reason
FROM $priced_postings
WHERE reason IS NOT NULL
