SELECT * FROM $reloaded_deals
