WITH known AS MATERIALIZED (
    SELECT * FROM ft_posting_f WHERE loaded_at IS NULL OR loaded_at < TIMESTAMP '2018-02-01'
)
SELECT 1 AS run_no, * FROM (WITH ft_posting_f AS (SELECT * FROM known) SELECT * FROM $mart_profile)
UNION ALL
SELECT 2, * FROM $mart_profile
