WITH edits AS (
    SELECT from_date, to_date, chapter, ledger_account, characteristic,
        unnest(['balance_out_rub', 'turn_deb_total']) AS measure,
        unnest([balance_out_rub, turn_deb_total]) AS original_value,
        round(unnest([balance_out_rub * 1.1, turn_deb_total * 0.9]), 8)::DECIMAL(23, 8)
            AS modified_value
    FROM $ordered_report
    WHERE place <= 3
)
SELECT * FROM edits WHERE original_value <> modified_value
