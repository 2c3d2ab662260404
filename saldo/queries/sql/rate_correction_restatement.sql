WITH corrected AS MATERIALIZED $merged_rates
SELECT o.chapter, o.ledger_account, o.characteristic, o.measure,
    o.amount AS old_value, n.amount AS new_value,
    (n.amount - o.amount)::DECIMAL(38, 8) AS difference
FROM $report_totals o
JOIN (WITH md_exchange_rate_d AS (SELECT * FROM corrected) SELECT * FROM $report_totals) n
    ON n.chapter IS NOT DISTINCT FROM o.chapter AND n.ledger_account = o.ledger_account
    AND n.characteristic = o.characteristic AND n.measure = o.measure
WHERE n.amount <> o.amount
