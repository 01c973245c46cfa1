-- Lag and rolling features of earlier period totals.
SELECT site_no, item_no, start_date, end_date, quantity,
    history[-1] AS lag_1,
    history[-2] AS lag_2,
    history[-3] AS lag_3,
    history[-7] AS lag_7,
    history[-14] AS lag_14,
    list_avg(history[-3:]) AS rolling_mean_3,
    list_sum(history[-3:]) AS rolling_sum_3,
    list_stddev_pop(history[-3:]) AS rolling_std_3,
    list_avg(history[-7:]) AS rolling_mean_7,
    list_sum(history[-7:]) AS rolling_sum_7,
    list_stddev_pop(history[-7:]) AS rolling_std_7,
    list_avg(history[-14:]) AS rolling_mean_14,
    list_sum(history[-14:]) AS rolling_sum_14,
    list_stddev_pop(history[-14:]) AS rolling_std_14,
    list_avg(history[-28:]) AS rolling_mean_28,
    list_sum(history[-28:]) AS rolling_sum_28,
    list_stddev_pop(history[-28:]) AS rolling_std_28
FROM (
    SELECT *, list_concat(repeat([0::DOUBLE], 28), list(quantity) OVER earlier) AS history
    FROM period_rows
    WINDOW earlier AS (PARTITION BY site_no, item_no ORDER BY start_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
