-- The names and positions of each period row's true flags.
-- uses: onehot_flags
SELECT site_no, item_no, start_date,
    list(column_name || '_' || level ORDER BY position) AS names, list(position ORDER BY position) AS positions
FROM period_rows UNPIVOT (level FOR column_name IN (site_name, item_name, vendor_name, holiday_name))
JOIN onehot_flags USING (column_name, level)
GROUP BY ALL
