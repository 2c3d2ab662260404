WITH starts AS (
    SELECT effective_from_date AS calendar_date, false AS is_reloaded FROM rd_deal_info
    UNION ALL
    SELECT effective_from_date, true FROM $reloaded_deals
)
SELECT calendar_date,
    count(*) FILTER (NOT is_reloaded) AS deals_before, count(*) FILTER (is_reloaded) AS deals_after,
    CASE
        WHEN deals_after > 0 THEN 'restored'
        WHEN deals_before > 0 THEN 'lost'
        ELSE 'missing'
    END AS status
FROM $days_of_2023 d
LEFT JOIN starts USING (calendar_date)
GROUP BY calendar_date
HAVING deals_before = 0 OR deals_after = 0
