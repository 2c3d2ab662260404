-- The delivered deals, or the stored ones if no file was accepted.
SELECT * FROM $delivered_deals
UNION ALL
SELECT * FROM rd_deal_info WHERE 'deal_info.csv' NOT IN $accepted_feeds
