SELECT * FROM $opening_balance_seed
UNION ALL
SELECT * FROM $january_balances
