SELECT client_rk, effective_from_date, count(*) AS row_count, count(DISTINCT c) AS distinct_rows
FROM dm_client c
GROUP BY ALL
HAVING row_count > 1
