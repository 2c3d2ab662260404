SELECT * EXCLUDE (place)
    REPLACE ((balance_out_rub + if(place <= 3, 1000, 0))::DECIMAL(23, 8) AS balance_out_rub)
FROM $ordered_report
