SELECT * EXCLUDE (from_date, to_date), count(*) OVER (PARTITION BY account_rk) AS times_counted
FROM $report_scopes
WHERE to_date = DATE '2018-01-31'
