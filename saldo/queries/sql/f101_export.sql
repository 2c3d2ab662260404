WITH report AS MATERIALIZED (
    SELECT place, COLUMNS(* EXCLUDE (place))::VARCHAR FROM $ordered_report
), records AS (
    SELECT place, list_value(*COLUMNS(* EXCLUDE (place))) AS fields FROM report
    UNION ALL
    SELECT 0, ['from_date', 'to_date', 'chapter', 'ledger_account', 'characteristic'] || flatten([
        flatten([[figure || part, 'r_' || figure || part] FOR part IN ['_rub', '_val', '_total']])
        FOR figure IN ['balance_in', 'turn_deb', 'turn_cre', 'balance_out']
    ])
)
SELECT place + 1 AS line_no,
    array_to_string([
        if(regexp_matches(f, '[;"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
        FOR f IN fields
    ], ';') AS line_text
FROM records
