-- Period rows with trailing test and validation windows.
SELECT site_no, item_no, start_date, end_date,
    CASE WHEN end_date >= latest - INTERVAL 2 MONTH THEN 'test'
        WHEN end_date >= latest - INTERVAL 2 MONTH - INTERVAL 1 MONTH THEN 'valid'
        ELSE 'train' END AS side_months,
    CASE WHEN end_date >= latest - INTERVAL 2 WEEK THEN 'test'
        WHEN end_date >= latest - INTERVAL 2 WEEK - INTERVAL 4 WEEK THEN 'valid'
        ELSE 'train' END AS side_weeks,
    CASE WHEN end_date >= latest - INTERVAL 1 YEAR THEN 'test'
        WHEN end_date >= latest - INTERVAL 1 YEAR - INTERVAL 1 YEAR THEN 'valid'
        ELSE 'train' END AS side_years
FROM (SELECT *, max(end_date) OVER () AS latest FROM period_rows)
