-- The test rows whose dates and features also occur in a train row.
SELECT row_no, dataset
FROM split_rows
QUALIFY side = 'test' AND bool_or(side = 'train') OVER (
    PARTITION BY dataset, start_date, end_date, price_list, periodic_disc_percentage, lag_1, lag_7, rolling_mean_7,
        rolling_std_7, days_since_last_sale, cal_month, is_promo, is_holiday, pack_size, shelf_zone
)
