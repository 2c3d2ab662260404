WITH breaks AS MATERIALIZED $balance_correct_in_sum,
mart AS MATERIALIZED $balance_continuity_repair,
remaining AS (
    SELECT account_rk
    FROM (SELECT DISTINCT account_rk, effective_date, account_in_sum, account_out_sum FROM mart)
    QUALIFY account_in_sum
        <> lag(account_out_sum) OVER (PARTITION BY account_rk ORDER BY effective_date)
)
SELECT (SELECT count(*) FROM breaks) AS total_inconsistencies,
    (SELECT count(DISTINCT account_rk) FROM breaks) AS affected_accounts,
    (SELECT count(*) FROM remaining) AS remaining_inconsistencies,
    count(*) AS total_records, count(DISTINCT account_rk) AS unique_accounts,
    min(effective_date) AS min_date, max(effective_date) AS max_date
FROM mart
