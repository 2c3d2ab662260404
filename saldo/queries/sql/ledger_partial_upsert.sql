WITH stored AS (
    SELECT code, first_day, map_from_entries(list((column_name, content))) AS cells
    FROM (
        SELECT ledger_account AS code, start_date AS first_day, COLUMNS(*)::VARCHAR
        FROM md_ledger_account_s
    ) UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (code, first_day))))
    GROUP BY ALL
), merged AS (
    SELECT map_concat(coalesce(s.cells, MAP {}), coalesce(d.cells, MAP {})) AS c
    FROM stored s
    FULL JOIN (SELECT * FROM $merged_lines WHERE file_name = 'md_ledger_account_s.csv') d
        ON code = d.cells['ledger_account']::BIGINT AND first_day = d.cells['start_date']::DATE
)
SELECT c['chapter'] AS chapter, c['chapter_name'] AS chapter_name,
    c['section_number']::INTEGER AS section_number, c['section_name'] AS section_name,
    c['subsection_name'] AS subsection_name, c['ledger1_account']::INTEGER AS ledger1_account,
    c['ledger1_account_name'] AS ledger1_account_name,
    c['ledger_account']::BIGINT AS ledger_account, c['ledger_account_name'] AS ledger_account_name,
    c['characteristic'] AS characteristic, c['is_resident']::INTEGER AS is_resident,
    c['is_reserve']::INTEGER AS is_reserve, c['is_reserved']::INTEGER AS is_reserved,
    c['is_loan']::INTEGER AS is_loan, c['is_reserved_assets']::INTEGER AS is_reserved_assets,
    c['is_overdue']::INTEGER AS is_overdue, c['is_interest']::INTEGER AS is_interest,
    c['pair_account'] AS pair_account, c['start_date']::DATE AS start_date,
    c['end_date']::DATE AS end_date, c['is_rub_only']::INTEGER AS is_rub_only,
    c['min_term'] AS min_term, c['min_term_measure'] AS min_term_measure,
    c['max_term'] AS max_term, c['max_term_measure'] AS max_term_measure,
    c['ledger_acc_full_name_translit'] AS ledger_acc_full_name_translit,
    c['is_revaluation'] AS is_revaluation, c['is_correct'] AS is_correct
FROM merged
