WITH report_lines AS MATERIALIZED (
    SELECT * FROM $data_lines WHERE file_name = 'dm_f101_round_f.csv'
), typed AS (
    SELECT *,
        regexp_full_match(name, '(r_)?(balance_in|turn_deb|turn_cre|balance_out)_(rub|val|total)')
            AS is_amount,
        name IN ('from_date', 'to_date') AS is_date,
        name IN ('chapter', 'ledger_account', 'characteristic') AS is_text,
        CASE
            WHEN is_text THEN content
            WHEN is_date AND regexp_full_match(content, '\d{4}-\d\d-\d\d') AND content[:4] <> '0000'
                THEN TRY_CAST(content AS DATE)::VARCHAR
            WHEN is_amount AND regexp_full_match(content, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(content AS DECIMAL(23, 8))::VARCHAR
        END AS cell
    FROM (
        SELECT file_id, line_no, unnest(names) AS name, unnest(fields) AS content
        FROM report_lines
        WHERE NOT is_malformed AND list_unique(names) = len(names)
    )
), good_lines AS (
    SELECT file_id, line_no, map_from_entries(list((name, cell))) AS c
    FROM typed
    GROUP BY ALL
    HAVING bool_and(is_text OR is_amount OR (is_date AND cell IS NOT NULL))
), copies AS MATERIALIZED (
    SELECT file_id, c['from_date']::DATE AS from_date, c['to_date']::DATE AS to_date,
        c['chapter'] AS chapter, c['ledger_account'] AS ledger_account,
        c['characteristic'] AS characteristic,
        c['balance_in_rub'] AS balance_in_rub, c['r_balance_in_rub'] AS r_balance_in_rub,
        c['balance_in_val'] AS balance_in_val, c['r_balance_in_val'] AS r_balance_in_val,
        c['balance_in_total'] AS balance_in_total, c['r_balance_in_total'] AS r_balance_in_total,
        c['turn_deb_rub'] AS turn_deb_rub, c['r_turn_deb_rub'] AS r_turn_deb_rub,
        c['turn_deb_val'] AS turn_deb_val, c['r_turn_deb_val'] AS r_turn_deb_val,
        c['turn_deb_total'] AS turn_deb_total, c['r_turn_deb_total'] AS r_turn_deb_total,
        c['turn_cre_rub'] AS turn_cre_rub, c['r_turn_cre_rub'] AS r_turn_cre_rub,
        c['turn_cre_val'] AS turn_cre_val, c['r_turn_cre_val'] AS r_turn_cre_val,
        c['turn_cre_total'] AS turn_cre_total, c['r_turn_cre_total'] AS r_turn_cre_total,
        c['balance_out_rub'] AS balance_out_rub, c['r_balance_out_rub'] AS r_balance_out_rub,
        c['balance_out_val'] AS balance_out_val, c['r_balance_out_val'] AS r_balance_out_val,
        c['balance_out_total'] AS balance_out_total, c['r_balance_out_total'] AS r_balance_out_total
    FROM good_lines
), good_keys AS (
    SELECT file_id, count(DISTINCT (from_date, to_date, ledger_account, characteristic)) AS size
    FROM copies
    WHERE from_date IS NOT NULL AND to_date IS NOT NULL
        AND ledger_account IS NOT NULL AND characteristic IS NOT NULL
    GROUP BY file_id
)
-- A file is sound if every one of its data lines gives a complete key of its own.
SELECT file_id, from_date, to_date, chapter, ledger_account, characteristic,
    COLUMNS('balance_|turn_')::DECIMAL(23, 8)
FROM copies
WHERE file_id IN (
    SELECT file_id
    FROM good_keys
    JOIN (SELECT file_id, count(*) AS size FROM report_lines GROUP BY ALL) USING (file_id, size)
)
