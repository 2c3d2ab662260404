-- Of client rows that tie on their end date, the one with the greatest segment is kept.
WITH clients AS (
    SELECT *
    FROM dm_client
    QUALIFY row_number() OVER (
        PARTITION BY client_rk, effective_from_date
        ORDER BY effective_to_date DESC NULLS FIRST, segment_cd DESC NULLS LAST
    ) = 1
)
SELECT deal_rk, d.effective_from_date, d.client_rk, deal_sum,
    c.effective_from_date AS client_from_date, c.effective_to_date AS client_to_date, segment_cd
FROM rd_deal_info d
LEFT JOIN clients c
    ON c.client_rk = d.client_rk AND c.effective_from_date <= d.effective_from_date
    AND coalesce(c.effective_to_date, 'infinity') >= d.effective_from_date
QUALIFY row_number() OVER (
    PARTITION BY deal_rk, d.effective_from_date ORDER BY c.effective_from_date DESC
) = 1
