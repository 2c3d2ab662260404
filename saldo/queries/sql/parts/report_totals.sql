-- One row per report row and total.
SELECT chapter, ledger_account, characteristic,
    unnest(['balance_in_total', 'turn_deb_total', 'turn_cre_total', 'balance_out_total'])
        AS measure,
    unnest([balance_in_total, turn_deb_total, turn_cre_total, balance_out_total]) AS amount
FROM $f101_report
