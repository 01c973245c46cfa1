-- Forecasts with the names of their codes' last period rows.
SELECT kind, site_no, item_no, start_date, end_date,
    coalesce(site_name, 'Unknown') AS site_name, coalesce(item_name, 'Unknown') AS item_name, predicted_quantity
FROM (SELECT DISTINCT * FROM forecast_rows)
LEFT JOIN (
    SELECT site_no, site_name FROM period_rows
    QUALIFY row_number() OVER (PARTITION BY site_no ORDER BY site_no DESC, item_no DESC, start_date DESC) = 1
) USING (site_no)
LEFT JOIN (
    SELECT item_no, item_name FROM period_rows
    QUALIFY row_number() OVER (PARTITION BY item_no ORDER BY site_no DESC, item_no DESC, start_date DESC) = 1
) USING (item_no)
