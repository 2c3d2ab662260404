WITH compared AS (
    SELECT deal_rk, effective_from_date,
        CASE
            WHEN o.deal_rk IS NULL THEN 'added'
            WHEN n.deal_rk IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        [
            if(o.deal_num IS DISTINCT FROM n.deal_num, 'deal_num', NULL),
            if(o.deal_name IS DISTINCT FROM n.deal_name, 'deal_name', NULL),
            if(o.deal_sum IS DISTINCT FROM n.deal_sum, 'deal_sum', NULL),
            if(o.client_rk IS DISTINCT FROM n.client_rk, 'client_rk', NULL),
            if(o.account_rk IS DISTINCT FROM n.account_rk, 'account_rk', NULL),
            if(o.agreement_rk IS DISTINCT FROM n.agreement_rk, 'agreement_rk', NULL),
            if(o.deal_start_date IS DISTINCT FROM n.deal_start_date, 'deal_start_date', NULL),
            if(o.department_rk IS DISTINCT FROM n.department_rk, 'department_rk', NULL),
            if(o.product_rk IS DISTINCT FROM n.product_rk, 'product_rk', NULL),
            if(o.deal_type_cd IS DISTINCT FROM n.deal_type_cd, 'deal_type_cd', NULL),
            if(coalesce(o.effective_to_date, DATE '2099-12-31') <> n.effective_to_date,
                'effective_to_date', NULL)
        ] AS differing,
        o.deal_sum AS old_deal_sum, n.deal_sum AS new_deal_sum
    FROM rd_deal_info o
    FULL JOIN $delivered_deals n USING (deal_rk, effective_from_date)
)
SELECT deal_rk, effective_from_date, change_type,
    list_sort([c FOR c IN differing IF c IS NOT NULL AND change_type = 'changed'])
        AS changed_columns,
    old_deal_sum, new_deal_sum
FROM compared
WHERE (change_type <> 'changed' OR list_count(differing) > 0) AND 'deal_info.csv' IN $accepted_feeds
