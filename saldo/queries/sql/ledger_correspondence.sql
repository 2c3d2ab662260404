SELECT debet_ledger_account, credit_ledger_account, count(*) AS posting_count,
    coalesce(sum(debet_amount_rub), 0) AS debet_amount_rub,
    coalesce(sum(credit_amount_rub), 0) AS credit_amount_rub
FROM $priced_postings
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
GROUP BY ALL
