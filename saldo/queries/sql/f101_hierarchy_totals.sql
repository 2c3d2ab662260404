WITH chart AS (
    SELECT ledger_account AS code, section_number, ledger1_account
    FROM md_ledger_account_s
    QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
), placed AS (
    SELECT *, unnest(['group', 'section', 'chapter', 'bank']) AS total_level
    FROM $f101_report r
    LEFT JOIN chart
        ON code = TRY_CAST(ledger_account AS BIGINT) AND regexp_full_match(ledger_account, '[0-9]+')
)
SELECT total_level,
    if(total_level <> 'bank', chapter, NULL) AS chapter,
    if(total_level IN ('group', 'section'), section_number, NULL) AS section_number,
    if(total_level = 'group', ledger1_account, NULL) AS ledger1_account,
    characteristic,
    sum(balance_in_total) AS balance_in_total, sum(turn_deb_total) AS turn_deb_total,
    sum(turn_cre_total) AS turn_cre_total, sum(balance_out_total) AS balance_out_total
FROM placed
GROUP BY 1, 2, 3, 4, 5
