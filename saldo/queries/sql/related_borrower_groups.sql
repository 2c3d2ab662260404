WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.client_rk AS one, b.client_rk AS other
    FROM rd_deal_info a JOIN rd_deal_info b USING (agreement_rk)
    UNION
    SELECT a.client_rk, b.client_rk
    FROM rd_deal_info a JOIN rd_deal_info b USING (account_rk)
), reach AS (
    SELECT client_rk AS origin, client_rk FROM rd_deal_info WHERE client_rk IS NOT NULL
    UNION
    SELECT origin, other FROM reach JOIN links ON one = client_rk WHERE origin < other
), members AS MATERIALIZED (
    SELECT client_rk, min(origin) AS group_rk FROM reach GROUP BY client_rk
), loans AS (
    SELECT client_rk, sum(deal_sum) AS total
    FROM (
        SELECT * FROM rd_deal_info
        QUALIFY row_number() OVER (PARTITION BY deal_rk ORDER BY effective_from_date DESC) = 1
    )
    GROUP BY client_rk
)
SELECT client_rk, group_rk, count(*) OVER (PARTITION BY group_rk) AS group_clients,
    coalesce(sum(total) OVER (PARTITION BY group_rk), 0) AS group_deal_total
FROM members
LEFT JOIN loans USING (client_rk)
