-- Every day of the panel with its 14-day period.
-- uses: densify_daily
SELECT sale_day, sale_day - ((sale_day - min(sale_day) OVER ()) % 14)::INT AS start_date, start_date + 13 AS end_date
FROM (SELECT DISTINCT sale_day FROM densify_daily)
