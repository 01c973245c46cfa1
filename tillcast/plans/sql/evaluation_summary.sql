-- Counts, errors and ranges of the one-step forecasts.
-- uses: forecast_errors
SELECT (SELECT count(*) FROM period_rows WHERE year(end_date) <> 2025) AS train_rows,
    (SELECT count(*) - 5 FROM (DESCRIBE period_rows))::INT AS feature_count,
    count(*) AS test_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    min(actual_quantity) AS actual_min, max(actual_quantity) AS actual_max, avg(actual_quantity) AS actual_mean,
    min(predicted_quantity) AS predicted_min, max(predicted_quantity) AS predicted_max,
    avg(predicted_quantity) AS predicted_mean
FROM forecast_errors
WHERE kind = 'normal'
