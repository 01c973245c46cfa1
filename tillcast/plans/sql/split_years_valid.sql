-- Period rows with 2024 as the test year and 2023 as the validation year.
SELECT site_no, item_no, start_date, end_date, quantity,
    CASE year(end_date) WHEN 2024 THEN 'test' WHEN 2023 THEN 'valid' ELSE 'train' END AS side
FROM period_rows
