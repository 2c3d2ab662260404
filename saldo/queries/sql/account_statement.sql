SELECT account_rk, count(*) OVER so_far AS entry_no, oper_date, side, counterparty_rk, amount,
    sum(coalesce(if(side = 'D', amount, -amount), 0)) OVER so_far AS running_net
FROM $posting_sides
WINDOW so_far AS (
    PARTITION BY account_rk
    ORDER BY oper_date, loaded_at NULLS LAST, side, counterparty_rk, amount NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
