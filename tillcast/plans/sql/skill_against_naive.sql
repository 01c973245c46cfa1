-- The model's error against that of repeating the previous total.
-- uses: forecast_errors
SELECT kind, forecast.site_no, count(*) AS scored_rows, avg(abs(miss)) AS model_mae,
    avg(abs(coalesce(earlier.quantity, 0) - actual_quantity)) AS naive_mae,
    model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM forecast_errors AS forecast
ASOF LEFT JOIN period_rows AS earlier ON forecast.site_no = earlier.site_no AND forecast.item_no = earlier.item_no
    AND forecast.start_date > earlier.start_date
GROUP BY kind, forecast.site_no
