WITH sums AS MATERIALIZED (SELECT DISTINCT * FROM rd_account_balance),
spans AS (
    SELECT account_rk, min(effective_date) AS first_day, max(effective_date) AS last_day
    FROM sums
    GROUP BY account_rk
), due AS (
    SELECT account_rk, calendar_date
    FROM spans
    JOIN $days_of_2023 c ON calendar_date BETWEEN first_day AND last_day
)
SELECT d.account_rk, calendar_date AS effective_date,
    if(calendar_date = s.effective_date, account_in_sum, account_out_sum) AS account_in_sum,
    account_out_sum, s.effective_date AS source_date, calendar_date <> s.effective_date AS is_filled
FROM due d
ASOF JOIN sums s ON d.account_rk = s.account_rk AND calendar_date >= s.effective_date
