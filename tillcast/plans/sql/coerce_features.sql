-- Handed-in features as numbers.
SELECT row_no, dataset, side,
    COLUMNS('^price_list$|_percentage$|^lag_|^rolling_|^days_|^cal_|^is_')::DOUBLE,
    CASE WHEN bool_and(coalesce(regexp_full_match(pack_size, '-?[0-9]+([.][0-9]+)?'), true)) OVER own_dataset
        THEN try_cast(pack_size AS DOUBLE)
        ELSE dense_rank() OVER (own_dataset ORDER BY pack_size NULLS LAST) - 1 END AS pack_size,
    CASE WHEN bool_and(coalesce(regexp_full_match(shelf_zone, '-?[0-9]+([.][0-9]+)?'), true)) OVER own_dataset
        THEN try_cast(shelf_zone AS DOUBLE)
        ELSE dense_rank() OVER (own_dataset ORDER BY shelf_zone NULLS LAST) - 1 END AS shelf_zone
FROM split_rows
WINDOW own_dataset AS (PARTITION BY dataset)
