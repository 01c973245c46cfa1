-- Weekly totals with a year-ago lag and an eight-week window.
-- uses: lag_features
SELECT site_no, item_no, start_date, start_date + 6 AS end_date, sum(quantity) AS quantity,
    avg(COLUMNS('^lag_|^rolling_'))
FROM (
    SELECT site_no, item_no, date_trunc('week', sale_day)::DATE AS start_date, quantity, lag_7,
        lag(quantity, 364, 0) OVER series AS lag_364,
        avg(lag_1) OVER (series ROWS 55 PRECEDING) AS rolling_mean_56,
        coalesce(stddev_samp(lag_1) OVER (series ROWS 55 PRECEDING), 0) AS rolling_std_56
    FROM lag_features
    WINDOW series AS (PARTITION BY site_no, item_no ORDER BY sale_day)
)
GROUP BY site_no, item_no, start_date
