-- The daily features rolled up to periods.
-- uses: daily_feature_panel, period_days
SELECT site_no, item_no, start_date, end_date, sum(quantity) AS quantity,
    arg_max(COLUMNS('^(site|item|vendor)_name$|^price_list$|_percentage$'), sale_day),
    avg(COLUMNS('^lag_|^rolling_|^days_since_last_sale$')),
    bool_or(is_holiday) AS is_holiday,
    arg_max(COLUMNS('^holiday_name$|^days_.*_holiday$|^cal_|^iso_week$|^is_payday_window$|^is_promo$'), sale_day)
FROM daily_feature_panel
JOIN period_days USING (sale_day)
GROUP BY site_no, item_no, start_date, end_date
