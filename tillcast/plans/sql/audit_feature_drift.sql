-- Each feature's mean on both sides of a dataset.
SELECT dataset, feature,
    avg(value) FILTER (side = 'train') AS train_mean,
    avg(value) FILTER (side = 'test') AS test_mean,
    if(train_mean = test_mean, 0, 100 * abs(train_mean - test_mean) / greatest(abs(train_mean), abs(test_mean)))
        AS difference_pct,
    coalesce(abs(train_mean - test_mean) > 0.5 * greatest(abs(train_mean), abs(test_mean)), false) AS drifted
FROM (
    SELECT dataset, side, COLUMNS('^price_list$|_percentage$|^lag_|^rolling_|^days_|^cal_|^is_')::DOUBLE FROM split_rows
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, side))))
GROUP BY dataset, feature
