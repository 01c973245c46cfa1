-- Period rows with the last two months, weeks or years as the test set.
SELECT site_no, item_no, start_date, end_date,
    if(end_date >= max(end_date) OVER () - INTERVAL 2 MONTH, 'test', 'train') AS side_months,
    if(end_date >= max(end_date) OVER () - INTERVAL 2 WEEK, 'test', 'train') AS side_weeks,
    if(end_date >= max(end_date) OVER () - INTERVAL 2 YEAR, 'test', 'train') AS side_years
FROM period_rows
