-- Period rows with 2025 as the test year.
SELECT site_no, item_no, start_date, end_date, site_name, item_name, quantity,
    if(year(end_date) = 2025, 'test', 'train') AS side
FROM period_rows
