-- Numeric features scaled to mean 0 and deviation 1.
-- uses: period_numbers
SELECT site_no, item_no, start_date, end_date, quantity,
    (COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))
        - avg(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))) OVER ())
    / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))) OVER (), 0), 1)
FROM period_numbers
