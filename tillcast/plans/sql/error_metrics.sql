-- RMSE and MAE per kind of forecast.
-- uses: forecast_errors
SELECT kind, unnest(['RMSE', 'MAE']) AS metric, unnest([sqrt(avg(miss * miss)), avg(abs(miss))]) AS metric_value
FROM forecast_errors
GROUP BY kind
