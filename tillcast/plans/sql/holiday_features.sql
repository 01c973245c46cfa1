-- The daily panel with holiday flags and distances.
-- uses: densify_daily, holiday_calendar
SELECT site_no, item_no, sale_day,
    today.holiday_date IS NOT NULL AS is_holiday,
    coalesce(today.holiday_name, 'not_holiday') AS holiday_name,
    coalesce(coming.holiday_date - sale_day, 0)::INT AS days_to_next_holiday,
    coalesce(sale_day - past.holiday_date, 0)::INT AS days_since_last_holiday
FROM densify_daily
LEFT JOIN holiday_calendar AS today ON sale_day = today.holiday_date
ASOF LEFT JOIN holiday_calendar AS coming ON sale_day < coming.holiday_date
ASOF LEFT JOIN holiday_calendar AS past ON sale_day > past.holiday_date
