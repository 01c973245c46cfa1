-- The daily panel with earlier quantities.
-- uses: densify_daily
SELECT site_no, item_no, sale_day, quantity,
    lag(quantity, 1, 0) OVER series AS lag_1,
    lag(quantity, 2, 0) OVER series AS lag_2,
    lag(quantity, 3, 0) OVER series AS lag_3,
    lag(quantity, 7, 0) OVER series AS lag_7,
    lag(quantity, 14, 0) OVER series AS lag_14
FROM densify_daily
WINDOW series AS (PARTITION BY site_no, item_no ORDER BY sale_day)
