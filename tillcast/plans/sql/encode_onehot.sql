-- Period rows with the names of their true flags.
-- uses: true_flags
SELECT site_no, item_no, start_date, end_date, is_holiday, is_payday_window,
    coalesce(names, []) AS true_flags, (SELECT count(*) FROM onehot_flags) AS flag_count
FROM period_rows
LEFT JOIN true_flags USING (site_no, item_no, start_date)
