-- The first 100 points with both predictions.
SELECT (row_number() OVER (ORDER BY site_no, item_no, end_date, start_date) - 1)::INT AS time_index,
    site_no, item_no, start_date, end_date,
    coalesce(one_step.actual_quantity, fed_back.actual_quantity) AS actual_quantity,
    one_step.predicted_quantity AS predicted_quantity_normal,
    fed_back.predicted_quantity AS predicted_quantity_recursive
FROM (SELECT DISTINCT * FROM forecast_rows WHERE kind = 'normal') AS one_step
FULL JOIN (SELECT DISTINCT * FROM forecast_rows WHERE kind = 'recursive') AS fed_back
    USING (site_no, item_no, start_date, end_date)
QUALIFY time_index < 100
