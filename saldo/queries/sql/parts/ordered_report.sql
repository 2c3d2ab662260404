-- The report's rows with their place in an exported file.
SELECT *, row_number() OVER (ORDER BY ledger_account, characteristic, chapter NULLS LAST) AS place
FROM $f101_report
