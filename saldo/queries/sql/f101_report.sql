SELECT * FROM $f101_backfill WHERE to_date = DATE '2018-01-31'
