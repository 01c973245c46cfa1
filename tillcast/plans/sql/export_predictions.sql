-- Forecasts with the names of their own period rows.
SELECT DISTINCT kind, site_no, item_no, start_date, end_date, site_name, item_name, actual_quantity, predicted_quantity
FROM forecast_rows
LEFT JOIN period_rows USING (site_no, item_no, start_date, end_date)
