WITH sound AS (
    SELECT * FROM md_account_d WHERE data_actual_end_date >= data_actual_date
), compared AS (
    SELECT v.account_rk, v.data_actual_date, v.data_actual_end_date,
        max(e.data_actual_end_date) AS earlier_end
    FROM sound v
    JOIN sound e ON e.account_rk = v.account_rk AND e.data_actual_date < v.data_actual_date
    GROUP BY ALL
)
SELECT account_rk, data_actual_date, 'overlap' AS finding,
    data_actual_date AS from_date, least(data_actual_end_date, earlier_end) AS to_date
FROM compared
WHERE data_actual_date <= earlier_end
UNION ALL
SELECT account_rk, data_actual_date, 'gap', earlier_end + 1, data_actual_date - 1
FROM compared
WHERE data_actual_date > earlier_end + 1
UNION ALL
SELECT account_rk, data_actual_date, 'inverted', NULL, NULL
FROM md_account_d
WHERE data_actual_end_date < data_actual_date
