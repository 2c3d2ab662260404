-- For three report dates, the report rows that each account feeds.
WITH periods AS (
    SELECT (date_trunc('month', report_date) - INTERVAL 1 MONTH)::DATE AS from_date,
        report_date - 1 AS to_date
    FROM (VALUES (DATE '2018-02-01'), (DATE '2018-02-04'), (DATE '2018-03-01')) t(report_date)
), versions AS (
    SELECT *, left(account_number, 5) AS prefix,
        if(regexp_full_match(prefix, '[0-9]+'), TRY_CAST(prefix AS BIGINT), NULL) AS code
    FROM md_account_d
)
SELECT DISTINCT from_date, to_date, account_rk, prefix AS ledger_account,
    char_type AS characteristic, currency_code IN ('810', '643') AS is_rub, chapter,
    c.ledger_account IS NOT NULL AS is_listed
FROM periods
JOIN versions ON data_actual_date <= to_date AND data_actual_end_date >= from_date
LEFT JOIN md_ledger_account_s c ON c.ledger_account = code
