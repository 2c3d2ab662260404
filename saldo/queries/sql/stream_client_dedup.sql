-- Of rows that tie on their end date, the greatest by the remaining columns is kept.
SELECT *, count(*) OVER (PARTITION BY client_rk, effective_from_date) AS rows_seen
FROM dm_client
QUALIFY row_number() OVER (
    PARTITION BY client_rk, effective_from_date
    ORDER BY effective_to_date DESC NULLS FIRST, client_name DESC NULLS LAST,
        birth_date DESC NULLS LAST, segment_cd DESC NULLS LAST, department_rk DESC NULLS LAST,
        address_text DESC NULLS LAST
) = 1
