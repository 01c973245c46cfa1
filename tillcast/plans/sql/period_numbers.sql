-- The keys, target and numeric features of the period table.
SELECT * EXCLUDE (site_name, item_name, vendor_name, holiday_name, is_holiday, is_payday_window) FROM period_rows
