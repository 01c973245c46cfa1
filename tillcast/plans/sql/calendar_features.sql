-- The daily panel with calendar parts.
-- uses: densify_daily
SELECT site_no, item_no, sale_day,
    month(sale_day)::INT AS cal_month, week(sale_day)::INT AS iso_week, year(sale_day)::INT AS cal_year,
    day(sale_day) NOT BETWEEN 2 AND 24 AS is_payday_window
FROM densify_daily
