-- Each store's three worst recursive forecasts.
-- uses: forecast_errors
SELECT site_no, row_number() OVER (PARTITION BY site_no ORDER BY round(rmse, 6) DESC, item_no)::INT AS error_rank,
    item_no, scored_rows, rmse, mae
FROM (
    SELECT site_no, item_no, count(*) AS scored_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM forecast_errors
    WHERE kind = 'recursive'
    GROUP BY ALL
)
QUALIFY error_rank <= 3
