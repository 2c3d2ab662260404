-- The report's rows from the enclosing statement's contributions of single accounts.
WITH sums AS (
    SELECT from_date, to_date, chapter, ledger_account, characteristic,
        sum(if(is_rub, opening, 0)) AS balance_in_rub, balance_in_rub AS r_balance_in_rub,
        sum(if(is_rub, 0, opening)) AS balance_in_val, balance_in_val AS r_balance_in_val,
        sum(opening) AS balance_in_total, balance_in_total AS r_balance_in_total,
        sum(if(is_rub, debit, 0)) AS turn_deb_rub, turn_deb_rub AS r_turn_deb_rub,
        sum(if(is_rub, 0, debit)) AS turn_deb_val, turn_deb_val AS r_turn_deb_val,
        sum(debit) AS turn_deb_total, turn_deb_total AS r_turn_deb_total,
        sum(if(is_rub, credit, 0)) AS turn_cre_rub, turn_cre_rub AS r_turn_cre_rub,
        sum(if(is_rub, 0, credit)) AS turn_cre_val, turn_cre_val AS r_turn_cre_val,
        sum(credit) AS turn_cre_total, turn_cre_total AS r_turn_cre_total,
        sum(if(is_rub, closing, 0)) AS balance_out_rub, balance_out_rub AS r_balance_out_rub,
        sum(if(is_rub, 0, closing)) AS balance_out_val, balance_out_val AS r_balance_out_val,
        sum(closing) AS balance_out_total, balance_out_total AS r_balance_out_total
    FROM contributions
    GROUP BY from_date, to_date, chapter, ledger_account, characteristic
)
SELECT from_date, to_date, chapter, ledger_account, characteristic,
    COLUMNS('balance_|turn_')::DECIMAL(23, 8)
FROM sums
