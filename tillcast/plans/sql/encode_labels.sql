-- Text features as ranks, with null last.
SELECT site_no, item_no, start_date, end_date,
    dense_rank() OVER (ORDER BY site_name NULLS LAST) - 1 AS site_name,
    dense_rank() OVER (ORDER BY item_name NULLS LAST) - 1 AS item_name,
    dense_rank() OVER (ORDER BY vendor_name NULLS LAST) - 1 AS vendor_name,
    dense_rank() OVER (ORDER BY holiday_name NULLS LAST) - 1 AS holiday_name,
    is_holiday, is_payday_window
FROM period_rows
