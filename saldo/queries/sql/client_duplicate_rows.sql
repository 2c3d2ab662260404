SELECT *
FROM dm_client
WHERE effective_from_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY client_rk, effective_from_date) > 1
