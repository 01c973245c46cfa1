-- The test year's scores under the saved trees.
-- uses: period_scores
SELECT site_no, item_no, start_date, end_date, site_name, item_name, actual_quantity,
    predicted_quantity AS predicted_quantity_normal
FROM period_scores
NATURAL JOIN period_rows
WHERE year(end_date) = 2025
