-- Numeric features scaled to the range 0 to 1.
-- uses: period_numbers
SELECT site_no, item_no, start_date, end_date, quantity,
    (COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))
        - min(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))) OVER ())
    / coalesce(nullif(max(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))) OVER ()
        - min(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date, quantity))) OVER (), 0), 1)
FROM period_numbers
