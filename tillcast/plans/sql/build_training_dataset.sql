-- The period table of the sales lines, scaled and encoded over both sides.
-- uses: build_period_table
WITH sided AS (
    SELECT *, if(year(end_date) = 2025, 'test', 'train') AS side FROM build_period_table
), numbers AS (
    UNPIVOT (
        SELECT site_no, item_no, start_date, side,
            COLUMNS('^price_list$|_percentage$|^lag_|^rolling_|^days_|^cal_|^iso_week$|^is_promo$')::DOUBLE
        FROM sided
    ) ON COLUMNS(* EXCLUDE (site_no, item_no, start_date, side))
), scaled AS (
    SELECT site_no, item_no, start_date,
        map_from_entries(list((name, (value - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1)))) AS x
    FROM numbers
    JOIN (SELECT name, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM numbers GROUP BY name)
        USING (name)
    GROUP BY ALL
), levels AS (
    SELECT list_sort(list_distinct(list(COLUMNS('(.*)_name$')))) AS '\1_levels' FROM sided
)
SELECT site_no, item_no, start_date, end_date, side, quantity,
    coalesce(list_position(site_levels, site_name) - 1, len(site_levels)) AS site_name,
    coalesce(list_position(item_levels, item_name) - 1, len(item_levels)) AS item_name,
    coalesce(list_position(vendor_levels, vendor_name) - 1, len(vendor_levels)) AS vendor_name,
    coalesce(x['price_list'], 0) AS price_list,
    coalesce(x['periodic_disc_percentage'], 0) AS periodic_disc_percentage,
    coalesce(x['periodic_disc_cc_percentage'], 0) AS periodic_disc_cc_percentage,
    coalesce(x['discount_tambahan_percentage'], 0) AS discount_tambahan_percentage,
    coalesce(x['lag_1'], 0) AS lag_1,
    coalesce(x['lag_2'], 0) AS lag_2,
    coalesce(x['lag_3'], 0) AS lag_3,
    coalesce(x['lag_7'], 0) AS lag_7,
    coalesce(x['lag_14'], 0) AS lag_14,
    coalesce(x['rolling_mean_3'], 0) AS rolling_mean_3,
    coalesce(x['rolling_sum_3'], 0) AS rolling_sum_3,
    coalesce(x['rolling_std_3'], 0) AS rolling_std_3,
    coalesce(x['rolling_mean_7'], 0) AS rolling_mean_7,
    coalesce(x['rolling_sum_7'], 0) AS rolling_sum_7,
    coalesce(x['rolling_std_7'], 0) AS rolling_std_7,
    coalesce(x['rolling_mean_14'], 0) AS rolling_mean_14,
    coalesce(x['rolling_sum_14'], 0) AS rolling_sum_14,
    coalesce(x['rolling_std_14'], 0) AS rolling_std_14,
    coalesce(x['rolling_mean_28'], 0) AS rolling_mean_28,
    coalesce(x['rolling_sum_28'], 0) AS rolling_sum_28,
    coalesce(x['rolling_std_28'], 0) AS rolling_std_28,
    coalesce(x['days_since_last_sale'], 0) AS days_since_last_sale,
    is_holiday,
    coalesce(list_position(holiday_levels, holiday_name) - 1, len(holiday_levels)) AS holiday_name,
    coalesce(x['days_to_next_holiday'], 0) AS days_to_next_holiday,
    coalesce(x['days_since_last_holiday'], 0) AS days_since_last_holiday,
    coalesce(x['cal_month'], 0) AS cal_month,
    coalesce(x['iso_week'], 0) AS iso_week,
    coalesce(x['cal_year'], 0) AS cal_year,
    is_payday_window,
    coalesce(x['is_promo'], 0) AS is_promo
FROM levels, sided
LEFT JOIN scaled USING (site_no, item_no, start_date)
