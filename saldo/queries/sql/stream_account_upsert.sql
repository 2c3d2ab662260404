WITH delivered AS MATERIALIZED (
    SELECT cells['data_actual_date']::DATE AS data_actual_date,
        cells['data_actual_end_date']::DATE AS data_actual_end_date,
        cells['account_rk']::BIGINT AS account_rk, cells['account_number'] AS account_number,
        cells['char_type'] AS char_type, cells['currency_rk']::BIGINT AS currency_rk,
        cells['currency_code'] AS currency_code, file_id AS source_file_id
    FROM $last_lines
    WHERE file_name = 'md_account_d.csv'
)
SELECT * FROM delivered
UNION ALL
SELECT *, NULL FROM md_account_d ANTI JOIN delivered USING (data_actual_date, account_rk)
