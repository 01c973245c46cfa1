-- Each scored forecast once, with its error.
SELECT DISTINCT *, predicted_quantity - actual_quantity AS miss
FROM forecast_rows
WHERE actual_quantity IS NOT NULL AND predicted_quantity IS NOT NULL
