WITH versions AS (
    SELECT *,
        lead(effective_from_date) OVER (PARTITION BY client_rk ORDER BY effective_from_date) - 1
            AS due
    FROM $client_dedup
    WHERE effective_from_date IS NOT NULL
)
SELECT client_rk, effective_from_date, effective_to_date,
    coalesce(due, effective_to_date, DATE '2099-12-31') AS repaired_to_date,
    CASE
        WHEN due IS NULL THEN 'last'
        WHEN effective_to_date IS NULL OR effective_to_date > due THEN 'overlap'
        WHEN effective_to_date < due THEN 'gap'
        ELSE 'ok'
    END AS finding
FROM versions
