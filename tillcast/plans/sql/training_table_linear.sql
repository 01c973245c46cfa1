-- Scaled numbers without nulls, and the positions of the true flags.
-- uses: scale_robust, true_flags
SELECT scaled.*, is_holiday, is_payday_window, coalesce(positions, []) AS flag_positions
FROM (
    SELECT site_no, item_no, start_date, end_date,
        coalesce(COLUMNS(* EXCLUDE (site_no, item_no, start_date, end_date)), 0)
    FROM scale_robust
) AS scaled
JOIN period_rows USING (site_no, item_no, start_date)
LEFT JOIN true_flags USING (site_no, item_no, start_date)
