-- Numeric features scaled by median and interquartile range.
-- uses: period_numbers
SELECT site_no, item_no, start_date, end_date, quantity,
    (COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))
        - quantile_cont(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity)), 0.5) OVER ())
    / coalesce(nullif(quantile_cont(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity)), 0.75) OVER ()
        - quantile_cont(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity)), 0.25) OVER (), 0), 1)
FROM period_numbers
