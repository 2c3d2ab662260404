WITH postings AS MATERIALIZED (
    SELECT *, NULL::TIMESTAMP AS loaded_at FROM $delivered_postings
    UNION ALL
    SELECT * FROM ft_posting_f WHERE 'ft_posting_f.csv' NOT IN $accepted_feeds
),
source_balances AS MATERIALIZED $opening_balance_upsert,
accounts AS MATERIALIZED $stream_account_upsert,
rates AS MATERIALIZED $merged_rates,
chart AS MATERIALIZED $ledger_partial_upsert
SELECT * FROM (
    WITH ft_posting_f AS (SELECT * FROM postings),
        ft_balance_f AS (SELECT * FROM source_balances),
        md_account_d AS (SELECT * FROM accounts),
        md_exchange_rate_d AS (SELECT * FROM rates),
        md_ledger_account_s AS (SELECT * FROM chart)
    SELECT * FROM $f101_report
)
