-- The recursive forecast of a damped average.
-- uses: forecast_seed
WITH RECURSIVE test_rows AS (
    SELECT *, row_number() OVER (PARTITION BY site_no, item_no ORDER BY start_date)::INT AS step_no
    FROM period_rows
    WHERE year(end_date) = 2025
), states AS (
    SELECT site_no, item_no, 0 AS step_no, 0::DOUBLE AS idle_before, 0::DOUBLE AS raw_score, history, idle
    FROM forecast_seed
    UNION ALL
    SELECT site_no, item_no, step_no, idle, score,
        list_append(history[2:], greatest(score, 0)), if(score > 0, 0, idle + 1)
    FROM (
        SELECT site_no, item_no, test_rows.step_no, history, idle,
            0.5 * history[-1] + 0.5 * list_avg(history) - 0.25 * list_stddev_pop(history[-7:])
                + if(is_payday_window, 0.125, 0) AS score
        FROM states
        JOIN test_rows USING (site_no, item_no)
        WHERE test_rows.step_no = states.step_no + 1
    )
)
SELECT site_no, item_no, start_date, end_date, step_no, idle_before, raw_score,
    greatest(raw_score, 0) AS predicted_quantity
FROM states
JOIN test_rows USING (site_no, item_no, step_no)
