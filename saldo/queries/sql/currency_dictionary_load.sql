SELECT cells['currency_cd'] AS currency_cd, cells['currency_name'] AS currency_name,
    cells['effective_from_date']::DATE AS effective_from_date,
    cells['effective_to_date']::DATE AS effective_to_date
FROM $merged_lines
WHERE file_name = 'dict_currency.csv'
