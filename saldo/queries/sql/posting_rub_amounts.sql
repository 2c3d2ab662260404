SELECT * EXCLUDE (credit_ledger_account, debet_ledger_account) FROM $priced_postings
