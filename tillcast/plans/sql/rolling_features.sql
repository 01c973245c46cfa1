-- Rolling statistics of the previous day's quantity.
-- uses: lag_features
SELECT site_no, item_no, sale_day,
    avg(lag_1) OVER (series ROWS 2 PRECEDING) AS rolling_mean_3,
    sum(lag_1) OVER (series ROWS 2 PRECEDING) AS rolling_sum_3,
    coalesce(stddev_samp(lag_1) OVER (series ROWS 2 PRECEDING), 0) AS rolling_std_3,
    avg(lag_1) OVER (series ROWS 6 PRECEDING) AS rolling_mean_7,
    sum(lag_1) OVER (series ROWS 6 PRECEDING) AS rolling_sum_7,
    coalesce(stddev_samp(lag_1) OVER (series ROWS 6 PRECEDING), 0) AS rolling_std_7,
    avg(lag_1) OVER (series ROWS 13 PRECEDING) AS rolling_mean_14,
    sum(lag_1) OVER (series ROWS 13 PRECEDING) AS rolling_sum_14,
    coalesce(stddev_samp(lag_1) OVER (series ROWS 13 PRECEDING), 0) AS rolling_std_14,
    avg(lag_1) OVER (series ROWS 27 PRECEDING) AS rolling_mean_28,
    sum(lag_1) OVER (series ROWS 27 PRECEDING) AS rolling_sum_28,
    coalesce(stddev_samp(lag_1) OVER (series ROWS 27 PRECEDING), 0) AS rolling_std_28
FROM lag_features
WINDOW series AS (PARTITION BY site_no, item_no ORDER BY sale_day)
